"""Periodic runs and grammar extensions against plain versions, on invented texts."""

import random

import numpy as np

from tidings.llm import periods, recompression


def plain_runs(words, shortest=12):
    """All maximal runs, each period tried at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i >= q and end - i + q >= shortest:
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda run: (run[0], run[2]))


def looping(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        at = rng.randrange(len(words) + 1)
        part = words[at:at + rng.randrange(1, 9)]
        words[at:at] = part * rng.randrange(1, 9) + part[:2]
    return words


def test_runs_equal_trying_all_places(spark):
    rng = random.Random(1)
    texts = [" ".join(looping(rng)) for _ in range(400)] + [None, "", " \n ", "x " * 3000, "a b c d e f g\t" * 3 + "a b"]
    rows = [(i or None, text, 0, 0) for i, text in enumerate(texts)]
    got = periods.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int, body int").repartition(3)).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row["doc_id"] or 0] or "").split()
        runs = plain_runs(words)
        assert (row["n_words"], [tuple(run) for run in row["runs"]]) == (len(words), runs)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert row["collapsed"] == " ".join(word for k, word in enumerate(words) if k not in gone)


def test_extensions_equal_comparing():
    rng = random.Random(2)
    for _ in range(200):
        inner = [int(word) + 2 for word in looping(rng)]
        text = np.array([0, *inner, 1])
        grammar = recompression.Grammar(text)
        if len(inner) < 2:
            continue
        a, b = np.sort(np.array([rng.sample(range(1, len(inner) + 1), 2) for _ in range(50)]), axis=1).T
        ahead = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
        behind = [next(k for k in range(len(text)) if text[i - 1 - k] != text[j - 1 - k]) for i, j in zip(a, b)]
        assert grammar.forward(a, b).tolist() == ahead and grammar.backward(a, b).tolist() == behind


def test_empty_table(spark):
    assert periods.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
