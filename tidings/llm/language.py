"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts
of the byte that followed. A text's score is its exact code length under the
frozen counts: where a context has not seen the next byte, the escape probability
(method C: distinct followers over all of them plus the count) is paid and the
next shorter context asked. The language with the shortest code wins.

A byte's cost depends on the bytes before it alone, so all costs are worked out
once, as one table for each order, and a text is scored by array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import materialize

ORDER = 3
TRAINING_DOCS = 2000     # about so many documents of each language are learned from
BLOCK = 1 << 20          # bytes scored at a time
UNKNOWN = "und"
MAX_GRAMS = 400_000      # byte sequences kept of each order; every language has an equal share
LETTER = regex.compile(r"\p{L}")


def grams(data: np.ndarray, order: int) -> np.ndarray:
    """Every ``order`` + 1 consecutive bytes as one number, the earliest byte highest."""
    n = len(data) - order
    out = np.zeros(max(n, 0), np.int64)
    for i in range(order + 1):
        out = (out << 8) | data[i:i + n] if n > 0 else out
    return out


def _bytes(text: str) -> np.ndarray:
    """A text's lower-case letters in UTF-8, all else as single spaces; one leads."""
    words = regex.sub(r"[^\p{L}]+", " ", text.lower())
    return np.frombuffer((" " * ORDER + words).encode("utf-8", "replace"), np.uint8).astype(np.int64)


def count_contexts(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts of byte sequences by language and order: (lang, depth, gram, n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                found = [_bytes(t) for t in texts]
                for depth in range(ORDER + 1):
                    values, n = np.unique(np.concatenate([grams(x[ORDER - depth:], depth) for x in found]),
                                          return_counts=True)
                    yield pd.DataFrame({"lang": name, "depth": depth, "gram": values, "n": n})

    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return (rows.mapInPandas(count, "lang string, depth int, gram long, n long")
            .groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n")))


class Model:
    """Frozen code lengths, in bits, of every learned byte sequence under every language."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        counts = counts.astype({"gram": "int64", "n": "int64"})
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []   # by order: known sequences, cost by language
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []  # by order: known contexts, cost of escaping them
        for depth in range(ORDER + 1):
            level = counts[counts["depth"] == depth]
            keys = np.unique(level["gram"].to_numpy())
            seen = np.zeros((len(keys), len(self.langs)))
            column = level["lang"].map({x: i for i, x in enumerate(self.langs)}).to_numpy(np.int64)
            seen[np.searchsorted(keys, level["gram"].to_numpy()), column] = level["n"].to_numpy()
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            escape = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
            direct = -np.log2(np.maximum(seen, 1) / np.maximum(total + kinds, 1)[at])
            shorter = keys & ((1 << (8 * depth)) - 1) if depth else keys
            below = self.costs(shorter, depth - 1) if len(keys) else np.zeros_like(seen)
            self.tables.append((keys, np.where(seen > 0, direct, escape[at] + below).astype(np.float32)))
            self.escapes.append((contexts, escape.astype(np.float32)))

    def costs(self, sequences: np.ndarray, depth: int = ORDER) -> np.ndarray:
        """Bits to code the last byte of each sequence after the ones before it, by language."""
        if depth < 0:
            return np.full((len(sequences), len(self.langs)), 8.0, np.float32)  # any byte, all alike
        keys, table = self.tables[depth]
        if not len(keys):
            return self.costs(sequences & ((1 << (8 * depth)) - 1), depth - 1)
        at = np.minimum(np.searchsorted(keys, sequences), len(keys) - 1)
        out = table[at]
        missed = np.flatnonzero(keys[at] != sequences)
        if len(missed):
            rest = sequences[missed]
            contexts, escape = self.escapes[depth]
            place = np.minimum(np.searchsorted(contexts, rest >> 8), len(contexts) - 1)
            paid = np.where((contexts[place] == rest >> 8)[:, None], escape[place], 0)
            out[missed] = paid + self.costs(rest & ((1 << (8 * depth)) - 1) if depth else rest, depth - 1)
        return out

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits the text takes under each language."""
        data, total = _bytes(text), np.zeros(len(self.langs))
        for start in range(0, len(data) - ORDER, BLOCK):
            sequences, n = np.unique(grams(data[start:start + BLOCK + ORDER], ORDER), return_counts=True)
            total += n @ self.costs(sequences)
        return total


def train(df: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          training_docs: int = TRAINING_DOCS) -> Model:
    """Learn a model from about ``training_docs`` documents of each language, picked by a hash of their id.

    Rows without a text or language teach nothing. The counts that reach the
    driver are at most ``MAX_GRAMS`` of each order: each language's most frequent
    sequences, equally many for all, however few texts a language has. Of more than
    1000 languages, the largest are learned.
    """
    known = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = known.groupBy(F.col(lang).alias("_lang")).agg((F.lit(float(training_docs)) / F.count("*")).alias("_share"))
    sizes = sizes.orderBy("_share").limit(1000)  # a bound for the broadcast: the 1000 largest languages
    draw = F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(sizes), known[lang] == F.col("_lang")).where(draw < F.col("_share"))
    counts = materialize(count_contexts(sample, text, lang), "contexts")
    share = MAX_GRAMS // max(counts.select("lang").distinct().count(), 1)
    place = F.row_number().over(Window.partitionBy("lang", "depth").orderBy(F.desc("n"), "gram"))
    return Model(counts.withColumn("place", place).where(F.col("place") <= share).drop("place").toPandas())


def predict(df: DataFrame, model: Model, text: str = "text", lang: str = "lang_pred",
            score: str = "score") -> DataFrame:
    """Add the predicted language of ``text`` and its score, replacing columns of those names.

    The score is the language's share of the text's probability under all languages. Null texts and texts without a letter
    are ``und`` with score 0; equal code lengths go to the first language by name.
    """
    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                if not text or not model.langs or not LETTER.search(text):
                    rows.append((UNKNOWN, 0.0))
                    continue
                bits = model.code_lengths(text)
                odds = np.exp2(np.maximum(bits.min() - bits, -1000))
                rows.append((model.langs[int(bits.argmin())], float(1 / odds.sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    kept = [c for c in df.columns if c.lower() not in (lang.lower(), score.lower())]
    return (df.select(F.struct(*kept).alias("row"), best(F.col(text)).alias("best"))
            .select("row.*", F.col("best.lang").alias(lang), F.col("best.score").alias(score)))
