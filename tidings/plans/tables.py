"""Stored current-state tables kept up to date by merging batches into them.

A table lives in a folder of committed versions (``plans.state``), cut into parts by
a hash of the key. An upsert reads and writes the parts that the batch touches and
leaves the files of all others in place. Batches may come in any order of ``seq``
and more than once: profiles keep the newest change of each key, deletes
included; posts keep the newest value of each field, and the seqs already counted.
Readers always see a complete version; a failed upsert leaves the previous one current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import posts, subscribers
from tidings.plans.state import Change, PartedTable, VersionedFolder, parts_of, point_name, save_tables
from tidings.session import materialize

PROFILES, POSTS, COUNTED = "profiles", "posts", "counted"
PROFILE_CHANGES = "subscriber_id string, seq bigint, deleted boolean, name string, email string, language string, tier string, partition int"


def stored(spark: SparkSession, table_dir: str) -> dict[str, PartedTable]:
    """The current version's tables; none before the first upsert."""
    folder = VersionedFolder(spark, table_dir)
    latest = folder.latest()
    return folder.parted(latest[0]) if latest else {}


def _commit(spark: SparkSession, table_dir: str, changes: dict[str, Change]) -> None:
    folder = VersionedFolder(spark, table_dir)
    latest = folder.latest()
    save_tables(folder, point_name(int(latest[0].rpartition("=")[2]) + 1 if latest else 0), {}, state=changes)


def upsert_profiles(spark: SparkSession, table_dir: str, batch_changes: DataFrame) -> DataFrame:
    """Merge accepted subscriber changes into the stored profile table, which is made if it is missing.

    Insert, replace, or delete keys whose latest change is a tombstone. Deleted
    keys stay stored as such, so that no older change revives them. Returns the profiles.
    """
    table = stored(spark, table_dir).get(PROFILES) or PartedTable(
        spark, "subscriber_id", spark.createDataFrame([], PROFILE_CHANGES).schema)
    batch = materialize(batch_changes.select(table.schema.names), "profile-changes")
    parts = parts_of(batch.select("subscriber_id"))
    rows = table.read(parts).unionByName(batch)
    newest = rows.groupBy("subscriber_id").agg(F.max_by(F.struct(*table.schema.names[1:]), "seq").alias("r")).select("subscriber_id", "r.*")
    _commit(spark, table_dir, {PROFILES: Change(table, newest, parts)})
    return current_profiles(spark, table_dir)


def current_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return stored(spark, table_dir)[PROFILES].read().where("not deleted").select(*subscribers.TABLE_COLUMNS)


def upsert_posts(spark: SparkSession, table_dir: str, batch_changes: DataFrame) -> DataFrame:
    """Merge typed post changes into the stored posts, which are made if they are missing. Returns the posts.

    A change counts once however often it comes, and sets only fields that no newer one has set.
    """
    tables = stored(spark, table_dir)
    counted = tables.get(COUNTED) or PartedTable(spark, "id", spark.createDataFrame([], "id string, seq bigint").schema)
    batch = batch_changes.dropDuplicates(["seq"])
    parts = parts_of(batch.select("id"))
    known = counted.read(parts)
    fresh = materialize(batch.join(known, ["id", "seq"], "left_anti"), "post-changes")
    new = posts.saved_posts(fresh)
    table = tables.get(POSTS) or PartedTable(spark, "id", new.schema)
    _commit(spark, table_dir, {POSTS: Change(table, posts.merge_saved(table.read(parts), new), parts),
                               COUNTED: Change(counted, known.unionByName(fresh.select("id", "seq")), parts)})
    return current_posts(spark, table_dir)


def current_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    return stored(spark, table_dir)[POSTS].read().select(*posts.STATE_COLUMNS)
