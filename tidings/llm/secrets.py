"""Secrets in texts: known forms, and strings that pass tests of randomness.

A candidate is a long run of letters and digits. Its encoding (hexadecimal,
base 32, base 36 or base 64) is inferred from its characters. Three tests ask whether it
could be random in that alphabet: chi-squared uniformity, the number of runs
above and below the alphabet's middle, and the correlation of neighbours. Those
that pass are held against ordinary writing, by how often its characters follow
each other in the corpus's own words; the false discovery rate is controlled over
all that pass, apart for each length, since short strings prove less.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import materialize

# Known forms in the order in which they are listed: pattern, group that is measured, its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
RANDOM = "random"
LENGTH_CLASSES = (20, 28, 40, 64, 128)
FALSE_DISCOVERIES = 0.01
RANDOM_LEVEL = 0.001      # a string this unlikely to be random in its alphabet is not taken for random
LEAST_OPEN = 0.1          # share of the next character that no count decides, so that odd words are no proof
OPEN_PAIRS = 50           # pairs seen after a character from which counts weigh more than the shares below
BINS_PER_DECADE, MOST_BINS = 10, 3000
ALPHABETS = {
    "0123456789abcdef": r"^[0-9a-f]+$",
    "0123456789ABCDEF": r"^[0-9A-F]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": r"^[A-Z2-7]+$",
    "0123456789abcdefghijklmnopqrstuvwxyz": r"^[0-9a-z]+$",
}
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Shares of capitals, small letters, digits and signs in ordinary writing, each spread evenly.
USUAL = np.repeat([0.06 / 26, 0.85 / 26, 0.07 / 10, 0.02 / 2], [26, 26, 10, 2])


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches of a pattern as structs (start, end, shown), in characters; ``shown`` is the group."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    shown = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(whole)), whole, lambda gap, m: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("size")))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"))
    spans = F.aggregate(steps, start, lambda done, s: F.struct(
        (done["at"] + s["gap"] + s["size"]).alias("at"),
        F.concat(done["spans"], F.array(F.struct((done["at"] + s["gap"]).alias("start"),
                                                 (done["at"] + s["gap"] + s["size"]).alias("end")))).alias("spans")),
        lambda done: done["spans"])
    return F.when(text.rlike(pattern), F.zip_with(spans, shown, lambda s, m: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), m.alias("shown")))).otherwise(
        F.expr("cast(array() as array<struct<start: bigint, end: bigint, shown: string>>)"))


def known_secrets(text: Column, kind: str) -> Column:
    """Spans (start, end) of one known form; matches whose measured part is too short are dropped."""
    pattern, group, least = FORMS[kind]
    if kind == "hex":  # a run of hex digits is maximal, so a short one can be passed over at once
        pattern = pattern[:-1] + f"{{{least},}}"
    return F.transform(F.filter(matches(text, pattern, group), lambda m: F.length(m["shown"]) >= least),
                       lambda m: F.struct(m["start"], m["end"]))


def _erfc(x: Column) -> Column:
    """Complementary error function for x >= 0, to seven digits (a rational approximation)."""
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return poly * F.exp(-x * x)


def _total(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda t, x: t + of(x))


def writing(texts: DataFrame) -> np.ndarray:
    """Log chance of each character of ``BASE64`` after each other one in the words of a table's column ``text``.

    Learns from every text. Each different word counts once, and none long enough
    to be a candidate, so no secret makes itself look ordinary however often it is copied.
    """
    found = F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_-]+"), F.lit(0)))
    words = (texts.select(F.explode(found).alias("word")).where(F.length("word").between(2, LENGTH_CLASSES[0] - 1))
             .distinct())
    pairs = words.select(F.explode(F.expr(
        "transform(sequence(1, length(word) - 1), i -> substr(translate(word, '-_', '+/'), i, 2))")).alias("pair"))
    counts = np.zeros((len(BASE64), len(BASE64)))
    for pair, n in pairs.groupBy("pair").count().collect():  # at most 64 x 64 rows
        counts[BASE64.index(pair[0]), BASE64.index(pair[1])] = n
    after = counts.sum(1, keepdims=True)
    still_open = np.maximum(LEAST_OPEN, OPEN_PAIRS / (OPEN_PAIRS + after))
    return np.log((1 - still_open) * counts / np.maximum(after, 1) + still_open * USUAL)


def battery(candidates: DataFrame, follows: np.ndarray) -> DataFrame:
    """Add ``p_random`` and ``p_text`` to a table with a candidate string in ``shown``.

    ``p_random``: chance that a random string of the alphabet looks at least this
    odd in the three tests. ``p_text``: the most that the chance can be for ordinary
    writing, whose characters follow each other as ``follows`` says, to speak so
    clearly for a random string (the inverse of the likelihood ratio, by Markov's inequality).
    """
    body = F.translate(F.regexp_replace("shown", "=+$", ""), "-_", "+/")
    alphabet = F.coalesce(*(F.when(F.col("body").rlike(p), F.lit(a)) for a, p in ALPHABETS.items()), F.lit(BASE64))
    df = candidates.withColumn("body", body).withColumn("alphabet", alphabet)
    df = df.withColumn("codes", F.expr("transform(split(body, ''), c -> cast(locate(c, alphabet) - 1 as double))"))
    n, k = F.size("codes").cast("double"), F.length("alphabet").cast("double")
    df = df.withColumn("squares", _total(F.transform(F.array_distinct("codes"), lambda v: F.pow(
        F.size(F.filter("codes", lambda c: c == v)).cast("double"), 2))))
    uniform = (k / n * F.col("squares") - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    neighbours = F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"),
                              F.slice("codes", 2, F.size("codes") - 1).alias("b"))
    changes = F.size(F.filter(neighbours, lambda p: (p["a"] < k / 2) != (p["b"] < k / 2)))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle, spread = (k - 1) / 2, (k * k - 1) / 12
    serial = _total(neighbours, lambda p: (p["a"] - middle) * (p["b"] - middle)) / (spread * F.sqrt(n - 1))
    t = F.col("t")
    chances = F.split(F.lit(",".join(map(repr, follows.ravel().tolist()))), ",").cast("array<double>")
    places = F.expr(f"transform(split(body, ''), c -> locate(c, '{BASE64}') - 1)")
    as_text = _total(F.arrays_zip(F.slice(places, 1, F.size("codes") - 1).alias("a"),
                                  F.slice(places, 2, F.size("codes") - 1).alias("b")),
                     lambda p: F.get(chances, p["a"] * len(BASE64) + p["b"]))
    as_random = -(n - 1) * F.log(k) - math.log(len(ALPHABETS) + 1)  # the alphabet was chosen among so many
    return (df.withColumn("t", uniform * uniform + runs * runs + serial * serial)  # chi-squared with 3 degrees
            .withColumn("p_random", _erfc(F.sqrt(t / 2)) + F.sqrt(2 * t / 3.141592653589793) * F.exp(-t / 2))
            .withColumn("p_text", F.exp(F.least(as_text - as_random, F.lit(0.0))))
            .drop("body", "alphabet", "codes", "squares", "t"))


def discoveries(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """The candidates that could be random and are kept by the Benjamini-Hochberg rule on ``p_text``.

    Those that fail the tests of randomness do not count. Each length class has its own limit.

    P-values are rounded up to a tenth of a decade, so the rule needs only a
    count for each class and step: at most a few thousand rows for any corpus.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p_text", F.lit(1e-299))) * BINS_PER_DECADE), F.lit(MOST_BINS))
    size = F.length("shown")
    group = sum(((size >= least).cast("int") for least in LENGTH_CLASSES[1:]), F.lit(0))
    binned = tested.where(F.col("p_random") >= RANDOM_LEVEL).withColumns({"_step": step, "_group": group})
    counts = binned.groupBy("_group", "_step").agg(F.count("*").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("_group").orderBy(F.desc("_step")))
    total = F.sum("n").over(Window.partitionBy("_group"))
    limits = (counts.withColumns({"rank": at_least, "m": total})
              .where(F.pow(F.lit(10.0), -F.col("_step") / BINS_PER_DECADE) <= rate * F.col("rank") / F.col("m"))
              .groupBy("_group").agg(F.min("_step").alias("_limit")))
    return (binned.join(F.broadcast(limits), "_group")  # one row per length class
            .where(F.col("_step") >= F.col("_limit")).drop("_step", "_group", "_limit"))


def find_secrets(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, the known forms' spans (``assign``, ``access``, ``hex``) and ``random``.

    Spans are arrays of (start, end) in characters, end exclusive. A random
    string that overlaps a known form is not listed again. Null and empty texts
    have no secrets. Repeated rows give repeated rows; rows may lack an id, and
    other columns play no part.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = materialize(
        df.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("at"),
                  *(known_secrets(body, kind).alias(kind) for kind in FORMS), matches(body, CANDIDATE).alias("candidates")),
        "secrets")
    known = F.concat(*(F.col(kind) for kind in FORMS))
    free = F.filter("candidates", lambda c: ~F.exists(known, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    follows = writing(df.select(body.alias("text")))
    tested = battery(found.select("at", F.inline(free)), follows)
    kept = discoveries(materialize(tested, "tested")).groupBy("at").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias(RANDOM))
    return (found.join(kept, "at", "left")
            .select("doc_id", *FORMS, F.coalesce(RANDOM, F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"))
                    .alias(RANDOM)))
