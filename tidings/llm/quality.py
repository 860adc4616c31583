"""Document selection by importance resampling.

Two generative models over hashed n-grams are fitted on labelled documents: one on
those that are wanted (the target), one on all of them (the raw text). A
document's importance is the ratio of its probabilities under both. Gumbel noise
on the log ratios and a top-k cut then draw k documents without replacement in
proportion to their importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import fsum
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.ordering import number_rows
from tidings.session import materialize

BUCKETS = 1 << 18
TRAINING_DOCS = 20_000   # about so many labelled documents are learned from
CUT_PART = 5             # one in so many of them is left out of the ratios and sets the cut
CERTAINTY = 3.0          # standard errors that a ratio must lie from 1 to count
TEMPERATURE = 1.0        # scale of the sampling noise; 1 is plain importance resampling
CACHE = 1 << 17
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
AGAIN = 6                # words of a phrase that is noted when it recurs in a document
REPEAT_MARKS = 3         # n-grams that the share of such phrases stands for


class Shapes(dict):
    """What a token looks like: a word in capitals, another word, a number, or the symbols themselves."""

    def __missing__(self, token: str) -> str:
        if len(self) > CACHE:
            self.clear()
        word = "A" if len(token) > 1 and token.isupper() else "a"
        self[token] = shape = word if token[0].isalpha() else "0" if token[0].isdigit() else token[:3]
        return shape


def features(text: str, shapes: Shapes) -> Iterator[str]:
    """Words and symbols in lower case, pairs of neighbours' shapes, and in what share of phrases the text repeats itself."""
    tokens = TOKEN.findall(text)
    yield from map(str.lower, tokens)
    looks = list(map(shapes.__getitem__, tokens))
    yield from map(" ".join, zip(looks, looks[1:]))
    phrases = [hash(p) for p in zip(*(tokens[i:] for i in range(AGAIN)))]
    if phrases:
        yield from [f"again {10 * (len(phrases) - len(set(phrases))) // len(phrases)}"] * REPEAT_MARKS


def _bucket(feature: str) -> int:
    return xxhash.xxh64_intdigest(feature.encode("utf-8", "replace")) % BUCKETS


class Model(NamedTuple):
    """Log ratio of each hash bucket, and the log weight from which a document counts towards k."""

    ratios: np.ndarray
    cut: float


class Weights(dict):
    """Log ratio of each n-gram, looked up by its hash when first met."""

    def __init__(self, ratios: np.ndarray):
        super().__init__()
        self.ratios = ratios
        self.shapes = Shapes()

    def __missing__(self, feature: str) -> float:
        if len(self) > CACHE:
            self.clear()
        self[feature] = value = float(self.ratios[_bucket(feature)])
        return value

    def of(self, text: str | None) -> float:
        """A text's log importance; each n-gram counts once, as in the fit."""
        return fsum(map(self.__getitem__, set(features(text or "", self.shapes))))


def fit(labelled: DataFrame, text: str = "text", wanted: str = "wanted", doc_id: str = "doc_id",
        training_docs: int = TRAINING_DOCS) -> Model:
    """Log ratio of target and raw probability for each hash bucket, and the cut that parts wanted from unwanted best.

    Learns from about ``training_docs`` rows, picked by a hash of their id, whose
    boolean ``wanted`` is set, copies once. N-grams are counted by documents, so
    that one long text cannot decide. Ratios not clearly different from 1 are 0, so that
    rare words say nothing. The cut comes from rows that the ratios were not learned
    from. Without wanted or unwanted rows all ratios are 0.
    """
    rows = labelled.where(F.col(wanted).isNotNull() & F.col(text).isNotNull())
    share = training_docs / max(rows.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good_docs, docs = np.zeros((2, BUCKETS), np.int64)
        shapes = Shapes()
        for batch in batches:
            for content, good in zip(batch["text"], batch["wanted"]):
                found = np.fromiter({_bucket(f) for f in set(features(content, shapes))}, np.int64)
                docs[found] += 1
                good_docs[found] += bool(good)
        used = np.flatnonzero(docs)
        yield pd.DataFrame({"bucket": used, "good": good_docs[used], "docs": docs[used]})

    sample = materialize(rows.where(draw < share).select(F.col(text).alias("text"), F.col(wanted).alias("wanted"))
                         .dropDuplicates(["text"]), "labelled")
    left_out = F.pmod(F.xxhash64(F.lit("cut"), "text"), F.lit(CUT_PART)) == 0
    counts = (sample.where(~left_out).mapInPandas(count, "bucket long, good long, docs long")
              .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
              .toPandas())  # at most BUCKETS rows
    ratios = np.zeros(BUCKETS)
    good, docs = counts["good"].to_numpy(float), counts["docs"].to_numpy(float)
    usual = sample.where(~left_out).agg(F.avg(F.col("wanted").cast("int"))).first()[0] or 0.0
    if 0 < usual < 1:
        ratio = np.log((good + usual / 2) / (docs + 0.5) / usual)
        sure = np.abs(good / docs - usual) > CERTAINTY * np.sqrt(usual * (1 - usual) / docs)
        ratios[counts["bucket"]] = np.where(sure, ratio, 0)
    tried = weigh(sample.where(left_out), ratios).select("wanted", "log_weight").toPandas()  # a part of training_docs
    return Model(ratios, best_cut(tried["log_weight"].to_numpy(float), tried["wanted"].to_numpy(bool)))


def best_cut(weights: np.ndarray, wanted: np.ndarray) -> float:
    """The weight from which the share of wanted texts exceeds that of unwanted ones most; 0 if either has none."""
    if wanted.all() or not wanted.any():
        return 0.0
    cuts = np.unique(weights)
    above = [1 - np.searchsorted(np.sort(weights[part]), cuts) / part.sum() for part in (wanted, ~wanted)]
    return float(cuts[np.argmax(above[0] - above[1])])


def weigh(df: DataFrame, ratios: np.ndarray, text: str = "text", name: str = "log_weight") -> DataFrame:
    """Add each text's log importance; null and empty texts get 0."""
    shared = df.sparkSession.sparkContext.broadcast(ratios)  # BUCKETS numbers

    @F.pandas_udf("double")
    def log_weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = Weights(shared.value)
        for batch in batches:
            yield pd.Series([weights.of(text) for text in batch], dtype="float64")

    return df.withColumn(name, log_weight(F.col(text)))


def resample(df: DataFrame, model: Model, text: str = "text", doc_id: str = "doc_id", k: int | None = None,
             temperature: float = TEMPERATURE, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``log_weight`` and whether it was drawn (``kept``).

    Draws ``k`` documents, by default as many as have a log weight of at least
    the model's cut. The noise comes from a hash of the id and text, so repeated
    rows are drawn or left together but for ties at the cut. Rows may lack an id;
    other columns play no part.
    """
    weighed = materialize(
        weigh(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model.ratios)
        .select("doc_id", "log_weight", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "weights")
    if k is None:
        k = weighed.where(F.col("log_weight") >= model.cut).count()
    uniform = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    gumbel = -F.log(-F.log(uniform))
    ranked = number_rows(weighed.withColumn("_rank", F.col("log_weight") / temperature + gumbel),
                         F.desc("_rank"), F.col("doc_id"), name="_place")
    return ranked.select("doc_id", "log_weight", (F.col("_place") < k).alias("kept"))
