"""Runs of words that repeat with a period, such as looping generated text, and texts without the repeats.

A run of period q and at least 2 q words has a multiple of q among the places whose
word comes again q words later. So only multiples of each period are tried, a
harmonic number in all, and a grammar of the text gives each one's exact extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.recompression import Grammar

SHORTEST = 12          # words in a run, at least
TOGETHER = 1 << 20     # bytes of text under one grammar
QUERIES = 1 << 18      # extensions looked up at once


def candidates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i and periods q, i a multiple of q, where a run may pass: words around i equal those around i + q.

    Half a run at least agrees with the words a period on, and that is 6 words or
    more, so two neighbours of place i agree as well as i itself.
    """
    n, root = len(words), int(len(words) ** 0.5)
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for q in range(1, min(root, n // 2) + 1):  # short periods: all multiples of one
        grid = words[::q]
        places.append(np.flatnonzero(grid[1:] == grid[:-1]) * q)
        periods.append(np.full(len(places[-1]), q))
    for k in range(n // (root + 1)):  # long ones: the k-th multiple of each
        q = np.arange(root + 1, min(n // 2, (n - 1) // (k + 1)) + 1)
        q = q[words[k * q] == words[(k + 1) * q]]
        places.append(k * q)
        periods.append(q)
    i, q = np.concatenate(places), np.concatenate(periods)
    padded = np.concatenate([[-1, -2], words, [-3, -4]])
    before2, before, after, after2 = (padded[i + d] == padded[i + q + d] for d in (0, 1, 3, 4))
    keep = before & (before2 | after) | after & after2
    return i[keep], q[keep]


def find_runs(texts: list[np.ndarray], shortest: int = SHORTEST) -> list[np.ndarray]:
    """Every text's runs as rows (start, length, period), by start, then period. Texts are arrays of word numbers."""
    tried = [candidates(words) for words in texts]
    some = [k for k, (i, _) in enumerate(tried) if len(i)]
    runs = [np.empty((0, 3), np.int64)] * len(texts)
    if not some:
        return runs
    # One sequence of the texts that need it, each with words of its own, and a single symbol around each
    size = 1 + max(int(texts[k].max()) for k in some)
    parts = [np.array([-1])]
    for k in some:
        parts += [texts[k] + k * size, np.array([-2 - k])]
    grammar = Grammar(np.unique(np.concatenate(parts), return_inverse=True)[1])
    offset = 1
    for k in some:
        i, q = tried[k]
        found = []
        for at in range(0, len(i), QUERIES):
            a, period = i[at:at + QUERIES] + offset, q[at:at + QUERIES]
            start = a - grammar.backward(a, a + period)
            length = a + period + grammar.forward(a, a + period) - start
            enough = length >= np.maximum(2 * period, shortest)
            found.append(np.unique(np.column_stack([start - offset, length, period])[enough], axis=0))
        rows = np.unique(np.concatenate(found), axis=0)  # by start, length, period: a run's multiples follow it
        same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
        rows = rows[np.append(True, ~same)[:len(rows)]]
        runs[k] = rows[np.lexsort([rows[:, 2], rows[:, 0]])]
        offset += len(texts[k]) + 1
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat: of each run its first period stays, unless another run drops it."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 0] + runs[:, 1], 1)
    return b" ".join(word for word, gone in zip(words, np.cumsum(edges[:-1]).tolist()) if not gone)


def periodic_runs(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shortest: int = SHORTEST) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``runs`` (start, length, period) and ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch
    of ``shortest`` (12 at least) words or more that repeats with its smallest period,
    at least twice, and that no neighbouring word extends. Runs may overlap; they
    come by start, then period. ``collapsed`` keeps the first period of each run,
    words joined by one space. Null and empty texts have no words. Repeated rows are
    treated alike, rows may lack an id, and other columns play no part. Each
    document is looked at by itself, so nothing is shuffled.
    """
    if shortest < 12:
        raise ValueError("shortest must be 12 or more")
    kind = df.schema[doc_id].dataType

    def rows(ids: list, bodies: list[bytes]) -> pd.DataFrame:
        numbers: dict[bytes, int] = {}
        words = [body.split() for body in bodies]
        texts = [np.array([numbers.setdefault(word, len(numbers)) for word in each], np.int64) for each in words]
        runs = find_runs(texts, shortest)
        return pd.DataFrame({"doc_id": ids, "n_words": [len(each) for each in words], "runs": [
            [dict(zip(("start", "length", "period"), run)) for run in found.tolist()] for found in runs],
            "collapsed": [collapse(each, found) if len(found) else b" ".join(each) for each, found in zip(words, runs)]})

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, bodies, size = [], [], 0
            for doc, body in zip(batch["doc_id"], batch["body"]):
                ids.append(doc)
                bodies.append(body or b"")
                size += len(bodies[-1])
                if size >= TOGETHER:
                    yield rows(ids, bodies)
                    ids, bodies, size = [], [], 0
            if ids:
                yield rows(ids, bodies)

    docs = df.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    found = docs.mapInPandas(together, "doc_id string, n_words long, runs array<struct<start long, length long, period long>>, collapsed binary")
    return found.withColumns({"doc_id": F.col("doc_id").cast(kind), "collapsed": F.col("collapsed").cast("string")})
