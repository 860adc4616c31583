"""What the jobs over whole tables return, against plain Python on small tables with nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidings.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def counted(rows):
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no tables with odd rows")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    """(doc_id, text) of every document, repeated rows included."""
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_token_digests(spark, folder, texts):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    plain = tokenizers.Tokenizer.from_file(queries.word_tokenizer())
    plain.no_truncation()
    plain.no_padding()
    expected = []
    for doc, text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), sha(" ".join(map(str, ids))), sha(plain.decode(ids, skip_special_tokens=False))))
    assert counted(queries.token_digests(spark, folder).collect()) == counted(expected)


def test_repeated_passages(spark, folder, texts):
    size = 35
    split = [(doc, words(text)) for doc, text in texts]
    starts = Counter(tuple(w[i:i + size]) for _, w in split for i in range(len(w) - size + 1))
    expected = []
    for doc, w in split:
        gone = {i + j for i in range(len(w) - size + 1) if starts[tuple(w[i:i + size])] > 1 for j in range(size)}
        expected.append((doc, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert counted(queries.without_repeats(spark, folder).collect()) == counted(expected)


def test_known_secrets(spark, folder, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    forms = [("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    expected = []
    for doc, text in texts:
        found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(forms)
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        kinds = Counter(f[3] for f in found)
        expected.append((doc, *(kinds[f[0]] for f in forms), sha(",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found)))))
    got = queries.secret_spans(spark, folder).drop("spans").collect()
    assert counted(got) == counted(expected)


def test_languages(spark, folder, texts):
    langs = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = queries.predicted_languages(spark, folder).collect()
    bare = {doc for doc, text in texts if not any(c.isalpha() for c in text or "")}
    judged = [r for r in got if r["held_out"] and r["doc_id"] not in bare and langs[r["doc_id"]]]
    assert len(got) == len(texts)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got if r["doc_id"] is not None)
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in judged) > 0.9 * len(judged)


def plain_simhash(text):
    w = [x for x in SPACE.split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if x]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(len(w) - 2, 1))] if w else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The fingerprints that each fingerprint reaches by steps of at most 3 bits."""
    left, groups = set(prints), {}
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {b for b in left if any((a ^ b).bit_count() <= 3 for a in new)}
            left -= new
        groups |= dict.fromkeys(group, group)
    return groups


def test_near_duplicate_groups(spark, folder, texts):
    prints = [(doc, plain_simhash(text)) for doc, text in texts]
    groups = plain_groups(p for _, p in prints)
    lowest = {}
    for doc, p in prints:
        if doc is not None:
            root = min(groups[p])
            lowest[root] = min(lowest.get(root, doc), doc)
    expected = [(doc, f"{p:016x}", lowest.get(min(groups[p]))) for doc, p in prints]
    assert counted(queries.near_duplicate_groups(spark, folder).collect()) == counted(expected)


def test_pipeline_keeps_one_document_of_each_group(spark, folder):
    # Made-up rows: a copy under another id, one without an id, two texts that share an id, and a repeated row.
    a, b, c = ("the harbour was quiet that morning and the boats lay still", "prices of grain rose again after a dry spring",
               "a short walk leads from the station to the old mill")
    rows = [(5, a, 1), (3, a, 2), (None, a, 3), (7, b, 4), (7, c, 5), (7, c, 5), (None, None, 6), (9, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(3, a, 2), (7, b, 4), (7, c, 5), (9, "", 7)} and kept.count() == 4
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, folder)
    assert counted(clean.collect()) == counted(rows)


def test_pipeline_result(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    got = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(documents.columns) < set(got.columns)
    rows = got.select("doc_id", "text", F.size("ids").alias("n")).collect()
    given = {doc for doc, _ in texts}
    assert 0.3 * len(given) < len(rows) <= len(given) and {r["doc_id"] for r in rows} <= given
    assert all((r["n"] > 0) == bool(r["text"]) for r in rows)
