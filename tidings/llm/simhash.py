"""SimHash near-duplicates: 64-bit fingerprints linked through a multi-index of their halves."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.components import components, with_lowest
from tidings.session import materialize

SEED = 42
BLOCK = 1 << 14  # shingles counted at a time


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The majority bits of the XXH64 values of a text's word shingles; 0 without words.

    Words are separated by ASCII white space and A-Z are lowered. A text with
    fewer words than a shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    ones, total = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, BLOCK)]:
        hashes = np.array(block, np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """Add the SimHash of ``text`` as a 64-bit integer column (null and blank texts: 0)."""

    @F.pandas_udf("long")
    def simhashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(x, shingle_words) for x in batch], dtype="int64")

    return df.withColumn(name, simhashes(F.col(text)))


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs (a, b), once each, of distinct fingerprints that differ in 1 to ``max_bits`` <= 3 bits.

    Two such fingerprints differ in at most one bit in one of their halves. Both
    halves are indexed; every fingerprint looks up its own half and those with
    one of its 0 bits set (the partner's own lookup covers the opposite flip),
    and full distances are verified.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with balls of one bit find distances up to 3")
    halves = F.array(*(F.struct(F.lit(i).alias("half"),
                                F.shiftrightunsigned("p", 32 * i).bitwiseAND(F.lit(0xFFFFFFFF)).alias("value"))
                       for i in (0, 1)))
    table = prints.select(F.col("fingerprint").alias("p")).distinct().select("p", F.inline(halves))
    flips = F.filter(F.array(*(F.lit(1 << bit) for bit in range(32))),
                     lambda bit: F.col("value").bitwiseAND(bit) == 0)
    ball = F.concat(F.array("value"), F.transform(flips, lambda bit: F.col("value").bitwiseOR(bit)))
    probes = table.select(F.col("p").alias("a"), "half", F.explode(ball).alias("value"), F.col("value").alias("own"))
    found = (probes.join(table.withColumnRenamed("p", "b"), ["half", "value"])
             .where((F.col("own") != F.col("value")) | (F.col("a") < F.col("b")))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits; a
    component is named by its smallest id. Copies share a fingerprint and meet
    there, never in pairs. Repeated rows stay repeated. Rows without an id take
    part and get their component's id, which is null if it has no id at all.
    Texts that are null, empty or blank are alike. Other columns play no part.
    """
    ids = F.col(doc_id).alias("doc_id")
    prints = materialize(fingerprints(df.select(ids, F.col(text).alias("text")), "text", "fingerprint", shingle_words)
                         .drop("text"), "fingerprints")
    groups = components(links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    lowest = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(groups, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = with_lowest(lowest, "component", "low", spread="fingerprint", name="component_id")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
