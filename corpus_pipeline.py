"""Corpus preparation: from raw documents to tokenised training data.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
last adds their token ids. ``run`` writes every stage as Parquet and goes on from
the written table, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import bpe, decontaminate, quality, queries, simhash, surrogates
from tidings.session import materialize


def _key() -> Column:
    """What tells documents apart: ids can be missing or shared by different texts. Rows with an id come first."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("print"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def _keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose key is listed in the column ``doc_id``."""
    listed = keys.select(F.col("doc_id").alias("listed")).distinct()
    return docs.join(listed, _key() == F.col("listed"), "left_semi")


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling towards good, civil text keeps."""
    drawn = quality.resample(_keyed(docs), queries.quality_model(spark, folder))
    return _keep(docs, drawn.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once."""
    first = _keep(docs, simhash.near_duplicates(_keyed(docs)).where("doc_id = component_id"))
    key = _free_name(docs, "key")
    return first.withColumn(key, _key()).dropDuplicates([key]).drop(key)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    name = _free_name(docs, "items")
    return decontaminate.find_contamination(docs, items, name=name).where(F.size(name) == 0).drop(name)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and their lengths counted anew."""
    count = _free_name(docs, "replaced")
    replaced = surrogates.pseudonymise(docs, queries.surrogate_key(), count=count).drop(count)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, queries.word_tokenizer())


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal data", replace_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
