"""Removal of passages that occur more than once, by Rabin-Karp hashes of every word window.

Every run of ``window`` consecutive words is hashed and the hashes are counted
over the whole corpus. To keep the shuffle small, a block of documents sends each
distinct hash once, packed with others of its bucket, and gets back one bit per
hash: whether another block has it too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 35
BLOCK_DOCS = 2000        # documents hashed together
BUCKET_DOCS = 2000       # documents' hashes per counting bucket, on average
BASE = 0x9E3779B97F4A7C15 | 1  # the rolling hash's odd base, modulo 2**64


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Rabin-Karp hash of every ``window`` consecutive words, empty for shorter texts.

    A window's hash is the sum of its words' 64-bit hashes times falling powers of
    the base, modulo 2**64; each is had from the one of half the length.
    """
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, np.uint64)
    term = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total, done, width, power = None, 0, 1, BASE  # term: hashes of `width` words; total: of `done` words
    while window:
        if window & 1:
            if total is None:
                total = term.copy()
            else:
                m = len(total) - width
                total = total[:m] * np.uint64(power) + term[done:done + m]
            done += width
        window >>= 1
        if window:
            term = term[:-width] * np.uint64(power) + term[width:]
            power = power * power % (1 << 64)
            width *= 2
    return _mixed(total[:n])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others, so that any bits can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def covered(repeated: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a repeated window: overlapping windows merge into maximal intervals."""
    edges = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(repeated)
    edges[at] += 1
    np.subtract.at(edges, at + window, 1)
    return np.cumsum(edges[:-1]) > 0


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()  # bytes split at ASCII white space only


def _block_hashes(texts: pd.Series, window: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text's window hashes, the block's distinct ones in order, and how often each occurs."""
    each = [window_hashes(_words(text), window) for text in texts]
    distinct, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *each]), return_counts=True)
    return each, distinct, counts


def remove_repeats(df: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW,
                   block_docs: int = BLOCK_DOCS, bucket_docs: int = BUCKET_DOCS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``kept`` (text) and ``removed`` (word intervals).

    A word goes if a window of ``window`` words that covers it also starts
    anywhere else, in this or another document; all copies go. ``kept`` holds the
    other words joined by one space; ``removed`` the maximal intervals as arrays
    [start, end) of word numbers. Null and empty texts have no words. Repeated
    rows are documents like any other, so texts long enough lose all their words.
    Rows may lack an id. Other columns play no part.
    """
    kind = df.schema[doc_id].dataType
    docs = df.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))  # text keeps null ids whole
    n_docs = df.count()
    blocks, buckets = max(1, n_docs // block_docs), max(1, n_docs // bucket_docs)
    shift = np.uint64(64 - max(1, (buckets - 1).bit_length()))
    size = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked = (docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
               .repartition(size, "block"))

    def send(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, distinct, counts = _block_hashes(block["text"], window)
        bucket = (distinct >> shift).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        return pd.DataFrame({"block": key[0], "bucket": bucket[starts],
                             "hashes": [x.tobytes() for x in np.split(distinct, starts[1:])] if len(starts) else []})

    def count(pieces: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.frombuffer(x, np.uint64) for x in pieces["hashes"]]
        values, where, seen = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
        flags = np.split(seen[where] > 1, np.cumsum([len(x) for x in arrays])[:-1])
        return pd.DataFrame({"block": pieces["block"], "bucket": pieces["bucket"],
                             "shared": [np.packbits(x).tobytes() for x in flags]})

    def cut(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        each, distinct, counts = _block_hashes(block["text"], window)
        repeated = counts > 1
        bucket = (distinct >> shift).astype(np.int64)
        for name, shared in zip(answers["bucket"], answers["shared"]):
            start, end = np.searchsorted(bucket, [name, name + 1])
            repeated[start:end] |= np.unpackbits(np.frombuffer(shared, np.uint8), count=end - start).astype(bool)
        rows = []
        for doc, text, hashes in zip(block["doc_id"], block["text"], each):
            words = _words(text)
            gone = covered(repeated[np.searchsorted(distinct, hashes)], len(words), window)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode("utf-8", "replace")
            rows.append((doc, len(words), kept, edges.tolist()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "kept", "removed"])

    sent = blocked.groupBy("block").applyInPandas(send, "block long, bucket long, hashes binary")
    answers = sent.groupBy("bucket").applyInPandas(count, "block long, bucket long, shared binary")
    return (blocked.groupBy("block").cogroup(answers.repartition(size, "block").groupBy("block"))
            .applyInPandas(cut, "doc_id string, n_words long, kept string, removed array<array<long>>")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))
