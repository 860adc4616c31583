"""Benchmark decontamination: BM25 search for test items in every passage of the training texts.

Test items form an inverted index. Each passage of a text is a query against it:
with block-max WAND, the largest score that a block of items can reach is summed
from the query's words first, and only blocks that can pass the threshold are
scored. An item found this way is contamination if both its question and its
answer overlap with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
HALF_PASSAGE = 32        # words at least; two neighbouring halves are a passage, and the longest item fits into one
ITEM_BLOCKS = 200         # groups of items whose largest word scores are kept together
THRESHOLD = 0.5          # share of an item's own best score that a passage must reach: question or answer alone has it
OVERLAP = 0.8            # share of five-word sequences of question and answer found in the text
SHINGLE = 5
INDEX_ITEMS = 20_000     # items indexed at a time; larger benchmarks take several passes
WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(tokens: list[str], width: int = SHINGLE) -> set[tuple[str, ...]]:
    """All different sequences of ``width`` words."""
    return set(zip(*(tokens[i:] for i in range(width))))


def overlaps(part: list[str], tokens: list[str]) -> bool:
    """Whether a text has enough of a part's five-word sequences; a shorter part counts as one sequence."""
    width = min(SHINGLE, len(part))
    wanted = shingles(part, width) if width else set()
    return len(wanted & shingles(tokens, width)) >= OVERLAP * len(wanted) if wanted else True


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last line is its answer; an item of one line is cut before its last sentence, if it has several."""
    for pattern in (r"^(.*\S)\s*\n\s*(\S.*)$", r"^(.*[.!?])\s+(\S.*)$"):
        if found := re.match(pattern, text.strip(), re.DOTALL):
            return found[1], found[2]
    return text, ""


class Index:
    """Inverted index of test items with BM25 scores and their maxima by block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [words(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.parts = [[words(part) for part in question_and_answer(text)] for _, text in items]
        self.half = max([HALF_PASSAGE, *map(len, texts)])
        self.terms: dict[str, int] = {}
        postings: dict[int, dict[int, int]] = {}
        for item, tokens in enumerate(texts):
            for token in tokens:
                counts = postings.setdefault(self.terms.setdefault(token, len(self.terms) + 1), {})
                counts[item] = counts.get(item, 0) + 1
        mean = max(sum(map(len, texts)) / max(len(texts), 1), 1)
        self.postings = [(np.empty(0, np.int64), np.empty(0))]  # term 0: any word that no item has
        self.size = max(1, -(-len(items) // ITEM_BLOCKS))
        self.blocks = -(-len(items) // self.size)
        best = np.zeros(len(items))
        self.highest = np.zeros((len(self.terms) + 1, self.blocks), np.float32)
        for term in range(1, len(self.terms) + 1):
            found = np.array(list(postings[term]), np.int64)
            n = np.array(list(postings[term].values()), float)
            length = np.array([len(texts[i]) for i in found]) / mean
            score = (np.log1p((len(items) - len(found) + 0.5) / (len(found) + 0.5))
                     * n * (K1 + 1) / (n + K1 * (1 - B + B * length)))
            self.postings.append((found, score))
            np.maximum.at(self.highest[term], found // self.size, score)
            best[found] += score
        self.needed = THRESHOLD * best * (1 - 1e-5)  # rounding must not lose a part that has exactly half
        padded = np.full(self.blocks * self.size, np.inf)
        padded[:len(items)] = np.where(best > 0, self.needed, np.inf)
        self.least = padded.reshape(-1, self.size).min(1) if self.blocks else padded

    def search(self, terms: np.ndarray) -> set[int]:
        """Items for which a passage with these terms scores at least their threshold."""
        terms = np.unique(terms)
        blocks = np.flatnonzero(self.highest[terms].sum(0) >= self.least)
        if not len(blocks):
            return set()
        scores = np.zeros(self.blocks * self.size)
        for term in terms:
            found, score = self.postings[term]
            scores[found] += score
        candidates = (blocks[:, None] * self.size + np.arange(self.size)).ravel()
        candidates = candidates[candidates < len(self.ids)]
        return set(candidates[scores[candidates] >= self.needed[candidates]].tolist())

    def contained(self, text: str | None) -> list[int]:
        """Ids of the items whose question and answer overlap with the text."""
        tokens = words(text)
        terms = np.fromiter((self.terms.get(t, 0) for t in tokens), np.int64, len(tokens))
        at = np.flatnonzero(terms)  # words that some item has; no others score
        if not len(at):
            return []
        size = len(self.terms) + 1
        distinct = np.unique(at // self.half * size + terms[at])  # by half passage
        halves, starts = np.unique(distinct // size, return_index=True)
        reach = np.zeros((halves[-1] + 2, self.blocks), np.float32)
        reach[halves] = np.add.reduceat(self.highest[distinct % size], starts)
        found: set[int] = set()
        for half in np.flatnonzero((reach[:-1] + reach[1:] >= self.least - 1e-3).any(1)):  # else no item can pass
            found |= self.search(terms[half * self.half:(half + 2) * self.half])
        return sorted(self.ids[i] for i in found if all(overlaps(part, tokens) for part in self.parts[i]))


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", name: str = "items") -> DataFrame:
    """Add to each document the ids of the test items it contains, as a sorted array column ``name``.

    The items are indexed ``INDEX_ITEMS`` at a time, so what each task holds is
    bounded; every document meets every index. Null and empty texts contain
    nothing, and items without words or an id are not looked for. A repeated item is listed
    as often as it occurs; rows and other columns stay as they are.
    """
    listed = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    parts = -(-listed.count() // INDEX_ITEMS)
    found = docs.withColumn(name, F.expr("cast(array() as array<bigint>)"))
    for part in range(parts):
        rows = listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        contained = _lookup(Index([tuple(row) for row in rows]))
        found = found.withColumn(name, F.array_sort(F.concat(name, contained(F.col(text)))))
    return found


def _lookup(index: Index):
    """A function of a text column that searches one index, which goes to every task."""

    @F.pandas_udf("array<long>")
    def contained(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([index.contained(x) for x in batch], dtype=object)

    return contained
