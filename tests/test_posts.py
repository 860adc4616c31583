"""Texts of post versions: carried from the change that set them, not through the ordered scan."""

from builders import EPOCH

from tidings.operators import posts


def test_texts_are_joined_not_scanned(spark, monkeypatch):
    scanned = []
    scan = posts.carry_forward
    monkeypatch.setattr(posts, "carry_forward", lambda df, *a, **k: scanned.append(dict(df.dtypes)) or scan(df, *a, **k))
    # Made-up changes; the first of them came twice, and the post "c" continues from a stored state.
    rows = [(1, "a", "t1", "one"), (1, "a", "t1", "one"), (2, "b", "t2", None), (3, "a", "t3", None), (4, "a", None, "two"),
            (5, "c", "t5", None)]
    changes = spark.createDataFrame([(seq, EPOCH, post, title, text, None, None, None) for seq, post, title, text in rows],
                                    "seq long, ts timestamp, id string, title string, text string, author string, category string, status string")
    state = spark.createDataFrame([("c", 0, 7, "old", "kept", None, None, None)],
                                  "id string, last_seq long, versions int, title string, text string, author string, category string, status string")
    found = posts.post_versions(changes, state=state, dedupe=True).select("seq", "id", "version", "title", "text")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "a", 1, "t1", "one"), (2, "b", 1, "t2", None), (3, "a", 2, "t3", "one"), (4, "a", 3, "t3", "two"), (5, "c", 8, "t5", "kept")]
    assert "string" not in {kind for columns in scanned for name, kind in columns.items() if "text" in name}
