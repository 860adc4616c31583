"""Repeated byte strings and the suffix arrays behind them, against plain versions, on invented texts."""

import collections
import random

import numpy as np
import pytest

from tidings.llm import copied_text, suffixes

LENGTH = 80


def noise(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdeé \n") for _ in range(n))


SHARED = noise(1, 150)
# Invented rows: null, empty and short texts, a missing id, copies, shared passages, one letter, periods, a long text.
TEXTS = [None, "", "short", noise(2, 300), noise(2, 300), noise(3, 90) + SHARED, SHARED + noise(4, 90), "a" * 700, "ab c" * 90,
         noise(5, 40) + SHARED + noise(6, 40) + SHARED, noise(7, 20000), noise(7, 20000)[5000:5100] + noise(8, 30)]


def without_repeats(texts, length):
    """What is left of each text, by counting every string."""
    bodies = [(text or "").encode() for text in texts]
    seen = collections.Counter(body[i:i + length] for body in bodies for i in range(len(body) - length + 1))
    for body in bodies:
        gone = set()
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone.update(range(i, i + length))
        yield len(body), bytes(b for i, b in enumerate(body) if i not in gone)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_removal_equals_counting(spark, shard_bytes):
    hot = [noise(100 + i, 60 + i % 7) + SHARED + noise(200 + i, 70) for i in range(40)]  # one passage in many surroundings
    texts = TEXTS + hot
    rows = [(None if i == 3 else i, text, "clash", 0, 0) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string, first int, block int").repartition(3)
    got = copied_text.remove_copied(df, length=LENGTH, block_bytes=5000, shard_bytes=shard_bytes).collect()
    want = dict(enumerate(without_repeats(texts, LENGTH)))
    assert len(got) == len(texts)
    for row in got:
        n, kept = want[3 if row["doc_id"] is None else row["doc_id"]]
        assert (row["n_bytes"], bytes(row["kept"])) == (n, kept), row["doc_id"]
        assert sum(end - start for start, end in row["removed"]) == n - len(kept)
        assert all(a[1] < b[0] for a, b in zip(row["removed"], row["removed"][1:]))


def test_empty_table(spark):
    assert copied_text.remove_copied(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_arrays_and_prefixes_equal_sorting():
    rng = random.Random(1)
    for k in range(300):
        text = bytes(rng.randrange(rng.choice([1, 2, 3, 200])) for _ in range(rng.randrange(80))) * rng.choice([1, 1, 5])
        letters = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_array(letters)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = suffixes.common_prefixes(letters, order)
        for a, b in zip(order, order[1:]):
            same = next((i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
            assert common[b] == same
