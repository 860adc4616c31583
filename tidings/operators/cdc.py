"""Decode raw post change events into typed change rows and rejects.

The post feed mixes several shapes (first match wins):

* flat document: a top-level ``id``; the six fields are taken as given;
* key-shaped event: ``payload._id`` names the post, nothing else changes;
* full image: ``payload.after`` is the JSON text of the whole document;
* partial update: ``payload.patch`` is JSON text whose ``$set`` holds changed fields.

Anything else is rejected with a reason: ``null_value``, ``malformed`` (not
UTF-8 JSON of an object, at the top or in the nested text), ``incomplete`` (no
shape matched), ``missing_id`` and ``non_string_patch``. All of it is built-in
column expressions, so decoding runs inside the scan's task without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.json import (
    is_object, settled, is_string_or_null, parse_object, unwrap_id, utf8_text, vmember, vnull, vtext,
)

POST_FIELDS = ("title", "text", "author", "category", "status")

TOP_DDL = ("id string, title string, text string, author string, category string, status string, "
           "payload variant")
DOC_DDL = "id variant, _id variant, title string, text string, author string, category string, status string"
SET_MEMBERS = ("id", "_id") + POST_FIELDS
PATCH_DDL = "`$set` struct<" + ", ".join(f"`{m}`: variant" for m in SET_MEMBERS) + ">"
KEY_DDL = "_id variant, `$oid` variant, `$numberLong` variant"

CHANGE_COLUMNS = ["seq", "ts", "kind", "id", *POST_FIELDS]


def _key_shaped_id(x_text: Column, inner: Column) -> Column:
    """Post id of a key-shaped event from ``payload._id``.

    ``x_text`` is ``payload._id`` as text (a number as its JSON text) and ``inner``
    that text parsed as a JSON object. An object yields its ``_id`` member, or the
    object itself when it is an extended-JSON wrapper (``$oid``, ``$numberLong``);
    an object with neither gives null (missing id). Any other value is the id.
    """
    member = inner["_id"]
    from_object = F.when(~vnull(member), unwrap_id(member, ("$oid", "$numberLong"))).otherwise(
        F.coalesce(vtext(inner["$oid"]), vtext(inner["$numberLong"])))
    return F.when(is_object(inner), from_object).otherwise(x_text)


def decode_posts(raw: DataFrame, patch_id_from_key: bool = False) -> DataFrame:
    """Every raw row with ``kind``, ``id`` and the five fields, or a ``reason``.

    Output columns: seq, ts, key, value, kind, id, title, text, author, category,
    status, reason. ``reason`` is null exactly for accepted rows. Each JSON text is
    parsed once, into a column of its own, and only for rows of its shape.

    A patch whose ``$set`` names no id is rejected (``missing_id``): the record
    key is not a reliable post id. ``patch_id_from_key`` opts into taking the id
    from the key instead (its top-level ``id``, else its ``payload._id`` read as
    for key-shaped events).
    """
    d = raw.select("seq", "ts", "key", "value", utf8_text(F.col("value")).alias("__text"))
    d = d.withColumn("__top", parse_object(F.col("__text"), TOP_DDL))
    top = F.col("__top")
    pid = vmember(top["payload"], "_id")
    after_txt = vtext(vmember(top["payload"], "after"))
    patch_txt = vtext(vmember(top["payload"], "patch"))

    d = d.withColumn(
        "kind",
        F.when(F.col("value").isNull() | ~is_object(top), F.lit(None))
         .when(top["id"].isNotNull(), F.lit("flat"))
         .when(~vnull(pid), F.lit("key"))
         .when(after_txt.isNotNull(), F.lit("after"))
         .when(patch_txt.isNotNull(), F.lit("patch")))
    kind = F.col("kind")
    d = d.withColumn("__pid", F.when(kind == "key", vtext(pid)))
    d = d.withColumn("__key", F.when(kind == "key", parse_object(F.col("__pid"), KEY_DDL)))
    d = d.withColumn("__doc", F.when(kind == "after", parse_object(after_txt, DOC_DDL)))
    d = d.withColumn("__patch", F.when(kind == "patch", parse_object(patch_txt, PATCH_DDL)))
    doc = F.col("__doc")
    pset = F.col("__patch")["$set"]

    all_strings = F.lit(True)
    for m in SET_MEMBERS:
        all_strings = all_strings & is_string_or_null(pset[m])
    d = d.withColumn(
        "id",
        F.when(kind == "flat", top["id"])
         .when(kind == "key", _key_shaped_id(F.col("__pid"), F.col("__key")))
         .when(kind == "after", F.coalesce(unwrap_id(doc["id"]), unwrap_id(doc["_id"])))
         .when(kind == "patch", F.coalesce(vtext(pset["id"]), vtext(pset["_id"]))))
    if patch_id_from_key:
        key_top = parse_object(utf8_text(F.col("key")), "id string, payload struct<_id: variant>")
        d = d.withColumn("__key_top", F.when((kind == "patch") & F.col("id").isNull(), key_top))
        d = d.withColumn("__key_pid", vtext(F.col("__key_top")["payload"]["_id"]))
        d = d.withColumn("__key_inner", parse_object(F.col("__key_pid"), KEY_DDL))
        key_id = F.coalesce(F.col("__key_top")["id"], _key_shaped_id(F.col("__key_pid"), F.col("__key_inner")))
        d = d.withColumn("id", F.when((kind == "patch") & F.col("id").isNull() & is_object(F.col("__patch")),
                                      key_id).otherwise(F.col("id")))
    d = d.withColumn("__non_string", (kind == "patch") & pset.isNotNull() & ~all_strings)
    d = d.withColumn(
        "reason",
        F.when(F.col("value").isNull(), F.lit("null_value"))
         .when(F.col("__text").isNull() | ~is_object(top), F.lit("malformed"))
         .when(kind.isNull(), F.lit("incomplete"))
         .when((kind == "after") & ~is_object(doc), F.lit("malformed"))
         .when((kind == "patch") & ~is_object(F.col("__patch")), F.lit("malformed"))
         .when(F.col("__non_string"), F.lit("non_string_patch"))
         .when(F.col("id").isNull(), F.lit("missing_id")))
    accepted = F.col("reason").isNull()
    fields = [F.when(accepted, F.when(kind == "flat", top[f])
                               .when(kind == "after", doc[f])
                               .when(kind == "patch", vtext(pset[f]))).alias(f) for f in POST_FIELDS]
    decoded = F.struct(F.when(accepted, kind).alias("kind"), F.when(accepted, F.col("id")).alias("id"),
                       *fields, F.col("reason"))
    return d.select("seq", "ts", "key", "value", settled(decoded))


def slim(decoded: DataFrame) -> DataFrame:
    """Decoded rows keeping the raw bytes only where they are needed, on rejects.

    Stored once, this one table serves both the typed changes and the rejects
    without decoding the feed twice or carrying accepted rows' raw values.
    """
    rejected_row = F.col("reason").isNotNull()
    return decoded.select("seq", "ts", F.when(rejected_row, F.col("key")).alias("key"),
                          F.when(rejected_row, F.col("value")).alias("value"), "kind", "id", *POST_FIELDS, "reason")


def typed_changes(decoded: DataFrame) -> DataFrame:
    """Accepted rows of ``decode_posts`` as typed changes."""
    return decoded.where(F.col("reason").isNull()).select(*CHANGE_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected rows of ``decode_posts`` with their reason and raw bytes."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "reason", "key", "value")


def key_ids(decoded: DataFrame) -> DataFrame:
    """Ids recovered from key-shaped events."""
    return decoded.where(F.col("kind") == "key").select("seq", "id")


def full_images(decoded: DataFrame) -> DataFrame:
    """Typed rows of full-document events."""
    return decoded.where(F.col("kind") == "after").select("seq", "id", *POST_FIELDS)


def set_patches(decoded: DataFrame) -> DataFrame:
    """Sparse typed rows of ``$set`` updates: unset fields stay null (unchanged)."""
    return decoded.where(F.col("kind") == "patch").select("seq", "id", *POST_FIELDS)


def source_millis(value_text: Column) -> Column:
    """``payload.ts_ms`` of a change envelope as a timestamp, or null."""
    parsed = parse_object(value_text, "payload struct<ts_ms: long>")
    ms = F.when(is_object(parsed), parsed["payload"]["ts_ms"])
    return F.timestamp_micros(ms * F.lit(1000))


def after_document_ids(decoded: DataFrame) -> DataFrame:
    """For full images: the document's ``id`` and ``_id`` as text (``$oid`` unwrapped)."""
    text = utf8_text(F.col("value"))
    top = parse_object(text, "payload struct<after: string>")
    doc = parse_object(top["payload"]["after"], "id variant, _id variant")
    return (decoded.where(F.col("kind") == "after")
            .select("seq", unwrap_id(doc["id"]).alias("doc_id"), unwrap_id(doc["_id"]).alias("doc_oid")))


def member_names(decoded: DataFrame) -> DataFrame:
    """Member names of each accepted event's document: the top level for flat
    events, the parsed ``after`` document, or the ``$set`` object of a patch.
    One row per (seq, kind, field); a name repeated in one document counts once."""
    text = utf8_text(F.col("value"))
    top = parse_object(text, "payload struct<after: string, patch: string>")
    patch = parse_object(top["payload"]["patch"], "`$set` string")
    kind = F.col("kind")
    doc_text = (F.when(kind == "flat", text)
                 .when(kind == "after", top["payload"]["after"])
                 .when(kind == "patch", patch["$set"]))
    return (decoded.where(kind.isin("flat", "after", "patch"))
            .select("seq", "kind", F.explode(F.array_distinct(F.json_object_keys(doc_text))).alias("field")))
