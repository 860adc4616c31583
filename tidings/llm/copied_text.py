"""Removal of byte strings that occur more than once, by suffix arrays over shards of the corpus.

Suffix arrays compare what lies in the same shard, so equal strings must meet in
one. Every string of ``length`` bytes has an anchor, the least hash of the short
byte groups inside it. Neighbouring strings mostly share theirs, which cuts a text
into overlapping segments, and segments with the same anchor go to the same shard.
Only anchors that occur twice can hold a repeated string; equal segments are sent
once, with their number. An anchor with very many different segments is split over
shards, whose distinct strings are then compared through their hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.suffixes import common_prefixes, suffix_array
from tidings.session import materialize

LENGTH = 400
GROUP_BITS = 6             # anchors are hashes of 2**6 bytes
BLOCK_BYTES = 8 << 20      # text cut together
SHARD_BYTES = 2 << 20      # text of one suffix array
TASK_BYTES = 128 << 20     # text of one task
BASE = 0x9E3779B97F4A7C15  # the rolling hash's odd base, modulo 2**64
STRING = np.dtype([("hash", np.uint64), ("digest", np.int64), ("first", np.int64)])
LETTERS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)  # a random number for each byte


def segments(body: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The anchors of all strings of ``length`` bytes in a text, where each one's segment starts and ends, and how often it occurs there."""
    n, width, power = len(body) - length + 1, 1, BASE
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), []
    low = LETTERS[np.frombuffer(body, np.uint8)]
    for _ in range(GROUP_BITS):  # hashes of twice as many bytes
        low = low[:-width] * np.uint64(power) + low[width:]
        width, power = width * 2, power * power % (1 << 64)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xBF58476D1CE4E5B9)
    low ^= low >> np.uint64(29)
    hashes, span, wanted = low, 1, length - width + 1
    while span < wanted:  # the least of twice as many, overlapping in the last step
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    anchors, ends = low[starts], np.append(starts[1:], n) + length - 1
    times = [np.count_nonzero(hashes[a:b] == anchor) for a, b, anchor in zip(starts.tolist(), (ends - width + 1).tolist(), anchors)]
    return anchors, starts, ends, times


def repeated_starts(bodies: list[bytes], counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which positions of the joined segments start a string that occurs more than once in them.

    Segment i stands for ``counts[i]`` equal ones. Also returns one position for
    each distinct string, and every segment's first position.
    """
    sizes = np.array([len(body) for body in bodies])
    first = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(bodies), np.uint8)
    weight = np.repeat(counts, sizes)
    inner = np.arange(len(text)) - np.repeat(first, sizes)
    weight[inner > np.repeat(sizes - length, sizes)] = 0  # strings that would run into the next segment
    order = suffix_array(text)
    string = np.cumsum(common_prefixes(text, order)[order] < length) - 1  # equal strings are neighbours in the array
    seen = np.bincount(string, weight[order])
    repeated = np.zeros(len(text), bool)
    repeated[order] = seen[string] > 1
    repeated &= weight > 0
    usable = np.flatnonzero(weight[order] > 0)
    _, one = np.unique(string[usable], return_index=True)
    return repeated, order[usable[one]], first


def remove_copied(df: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH,
                  block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed`` (byte intervals).

    A byte of the UTF-8 text goes if a string of ``length`` bytes (64 at least)
    that covers it also starts anywhere else, in this or another document; all
    copies go. ``removed`` holds the maximal intervals as arrays [start, end).
    Null and empty texts have no bytes. Repeated rows are documents like any
    other, so long ones lose all their bytes. Rows may lack an id; other columns
    play no part, and an empty table gives no rows.
    """
    if length < 1 << GROUP_BITS:
        raise ValueError(f"length must be {1 << GROUP_BITS} or more")
    spark, kind = df.sparkSession, df.schema[doc_id].dataType
    n_bytes = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // TASK_BYTES)
    block = F.pmod("row", F.lit(n_bytes // block_bytes + 1)).alias("block")
    docs = df.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    docs = docs.select(F.xxhash64("doc_id", "body").alias("row"), "doc_id", "body")  # equal rows may share theirs

    def anchor(batches):
        for batch in batches:
            found = []
            for row, body in zip(batch["row"], batch["body"]):
                anchors, starts, ends, times = segments(body, length)
                digests = [xxhash.xxh3_64_intdigest(body[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                found.append((np.full(len(starts), row), anchors.view(np.int64), np.array(digests, np.uint64).view(np.int64),
                              starts, ends - starts, np.array(times, np.int64)))
            yield pd.DataFrame(dict(zip(("row", "anchor", "digest", "start", "size", "times"), map(np.concatenate, zip(*found)))))

    found = materialize(docs.where(F.octet_length("body") >= length).select("row", "body")
                        .mapInPandas(anchor, "row long, anchor long, digest long, start int, size int, times int"), "segments")
    twice = found.groupBy("anchor").agg(F.sum("times").alias("n"), F.sum("size").alias("total")).where("n > 1").drop("n")
    found = materialize(found.drop("times").join(twice, "anchor"), "repeated-anchors")
    distinct = materialize(
        found.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "size")).alias("at"),
                                              F.first(F.floor(F.col("total") / shard_bytes) + 1).alias("pieces"))
        .select("anchor", "digest", "n", "at.*", "pieces"), "distinct-segments")
    shards = (distinct.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    shard = F.pmod(F.xxhash64("anchor", F.pmod("digest", "pieces")), F.lit(shards)).alias("shard")

    def dealt(rows: DataFrame, *columns: Column | str):
        return rows.select(block, *columns).repartition(parts, "block").groupBy("block")

    def fetch(texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        body = dict(zip(texts["row"], texts["body"])) if len(wanted) else {}
        return wanted[["shard", "anchor", "digest", "n", "pieces"]].assign(
            body=[body[row][start:start + size] for row, start, size in zip(wanted["row"], wanted["start"], wanted["size"])])

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["anchor", "digest"], ignore_index=True)
        repeated, distinct_at, first = repeated_starts(part["body"].tolist(), part["n"].to_numpy(), length)
        starts, ends = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2).T
        of = np.searchsorted(first, starts, "right") - 1
        anchor, digest, pieces, texts = (part[name].to_numpy() for name in ("anchor", "digest", "pieces", "body"))
        spans = pd.DataFrame({"anchor": anchor[of], "digest": digest[of], "first": starts - first[of], "last": ends - first[of]},
                             dtype="Int64")  # whole numbers stay exact beside missing ones
        of = np.searchsorted(first, distinct_at, "right") - 1
        at, of = distinct_at[pieces[of] > 1], of[pieces[of] > 1]  # other shards may hold these strings too
        place = at - first[of]
        hashes = np.array([xxhash.xxh3_64_intdigest(texts[k][x:x + length]) for k, x in zip(of.tolist(), place.tolist())], np.uint64)
        strings = np.empty(len(at), STRING)
        strings["hash"], strings["digest"], strings["first"] = hashes, digest[of], np.where(repeated[at], -1, place)
        asked = pd.DataFrame({"anchor": anchor[of], "bucket": (hashes % pieces[of].astype(np.uint64)).astype(np.int64)})
        packed = [(*key, strings[rows].tobytes()) for key, rows in asked.groupby(["anchor", "bucket"]).indices.items()]
        asked = pd.DataFrame(packed, columns=["anchor", "bucket", "strings"]).astype({"anchor": "Int64", "bucket": "Int64"})
        return pd.concat([spans, asked])[["anchor", "digest", "first", "last", "bucket", "strings"]]

    def match(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        strings = np.frombuffer(b"".join(part["strings"]), STRING)  # each shard names a string once
        _, which, times = np.unique(strings["hash"], return_inverse=True, return_counts=True)
        new = strings[(times[which] > 1) & (strings["first"] >= 0)]
        return pd.DataFrame({"anchor": key[0], "digest": new["digest"], "first": new["first"], "last": new["first"] + 1})

    def cut(texts: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        of_row = {row: part for row, part in spans.groupby("row")}
        rows = []
        for row, doc, body in zip(texts["row"], texts["doc_id"], texts["body"]):
            gone = np.zeros(len(body) + 1, np.int64)
            if row in of_row:
                np.add.at(gone, of_row[row]["first"], 1)
                np.subtract.at(gone, of_row[row]["last"], 1)
            gone = np.cumsum(gone[:-1]) > 0
            rows.append((doc, len(body), np.frombuffer(body, np.uint8)[~gone].tobytes(),
                         np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "removed"])

    bodies = dealt(docs, "row", "body").cogroup(
        dealt(distinct, "row", "start", "size", shard, "anchor", "digest", "n", "pieces")).applyInPandas(
        fetch, "shard long, anchor long, digest long, n long, pieces long, body binary")
    compared = materialize(bodies.repartition(max(parts, shards * shard_bytes // TASK_BYTES), "shard").groupBy("shard").applyInPandas(
        compare, "anchor long, digest long, first long, last long, bucket long, strings binary"), "repeated-strings")
    spans = compared.where("strings is null").select("anchor", "digest", "first", "last").unionAll(
        compared.where("strings is not null").groupBy("anchor", "bucket").applyInPandas(
            match, "anchor long, digest long, first long, last long"))
    placed = found.join(spans, ["anchor", "digest"]).withColumns({
        "first": F.col("start") + F.col("first"), "last": F.col("start") + F.col("last") + length - 1})
    return dealt(docs, "row", "doc_id", "body").cogroup(dealt(placed, "row", "first", "last")).applyInPandas(
        cut, "doc_id string, n_bytes long, kept binary, removed array<array<long>>").withColumn("doc_id", F.col("doc_id").cast(kind))
