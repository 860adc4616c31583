"""Jobs over a folder of tables that apply the training-data operators to whole tables.

Each takes (spark, folder) and reads ``documents`` (doc_id, text, lang, ...), some
also ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import functools
import os
import secrets as secret_numbers

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (
    bpe, copied_text, decontaminate, fingerprints, language, quality, repeats, secrets, simhash, surrogates, whitening,
)
from tidings.llm.ordering import number_rows

KEY_VARIABLE = "TIDINGS_SURROGATE_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def word_tokenizer() -> str:
    """The tokenizer file used where none is given."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def surrogate_key() -> str:
    """The secret under which surrogates are drawn: from the environment, else a new random one for this process.

    Set it where surrogates must stay the same from one run to the next.
    """
    return os.environ.get(KEY_VARIABLE) or secret_numbers.token_hex(32)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, word_tokenizer(), decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join("ids", " ")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of the same texts with their last quarter taken from the next document."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text").cast("long")
    places = number_rows(docs.select("doc_id", size.alias("n_chars")), F.col("doc_id"), name="place")
    last = F.lit(places.agg(F.max("place")).first()[0])
    following = places.select(F.col("doc_id").alias("next_id"),
                              F.when(F.col("place") == 0, last).otherwise(F.col("place") - 1).alias("place"))
    nexts = places.join(following, "place").select(
        F.col("doc_id").alias("of_id"), "next_id", F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    printed = docs.withColumn("lanes", fingerprints.fingerprint(F.col("text")))
    ends = printed.join(nexts, F.col("doc_id") == F.col("next_id")).select(
        F.col("of_id").alias("doc_id"), "quarter", F.substring("text", F.lit(1), F.col("quarter")).alias("end"),
        F.col("lanes").alias("next_lanes"))
    edited = printed.join(ends, "doc_id").select(
        "doc_id", size.alias("n_chars"), "lanes", "next_lanes",
        F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("quarter")), "end").alias("edited"))
    both = edited.select("doc_id", "n_chars", "lanes", "next_lanes", _sha256(F.col("edited")).alias("edited_sha256"),
                         fingerprints.fingerprint(F.col("edited")).alias("edited_lanes"))
    signed = both.withColumns({f"{name}_sign": fingerprints.signature(F.col(name))
                               for name in ("lanes", "next_lanes", "edited_lanes")})
    near = lambda other: fingerprints.likeness(F.col("lanes_sign"), F.col(f"{other}_sign"), F.col("lanes") == F.col(other))
    return signed.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("lanes")).alias("fingerprint"),
                         fingerprints.as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
                         near("edited_lanes").alias("near_edited"), near("next_lanes").alias("near_next"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.pseudonymise(docs, surrogate_key())


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), _sha256(F.col("kept")).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts, a digest of the known forms and a list of all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    def listed(*kinds: str) -> Column:
        spans = F.concat(*(ranked(rank, kind) for rank, kind in enumerate(kinds)))
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in secrets.FORMS),
                        _sha256(listed(*secrets.FORMS)).alias("base_sha256"),
                        listed(*secrets.FORMS, secrets.RANDOM).alias("spans"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that a third of the documents had no part in."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_model(spark: SparkSession, folder: str):
    """Importance ratios learned from labelled documents: good and not toxic ones are wanted."""
    wanted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = _table(spark, folder, "labels").select("doc_id", wanted.alias("wanted"))
    return quality.fit(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents importance resampling keeps."""
    return quality.resample(_table(spark, folder, "documents"), quality_model(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near ones form."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.size("items").cast("long").alias("n_items"), "items")


def without_copied_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    kept = copied_text.remove_copied(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates, one row for each component."""
    vectors = whitening.whiten(_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "of")
    return vectors.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", F.col("of.whitened").alias("whitened"),
        F.col("of.explained").alias("explained"), "identity_error")
