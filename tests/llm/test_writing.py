"""The picture of ordinary writing that random strings are held against."""

from tidings.llm import secrets


def test_every_text_counts(spark):
    # Made-up texts: each letter follows Q in one of them only, among thousands of others.
    texts = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 2500 = 0, concat('Q', char(97 + int(id / 2500))), concat('word ', id)) text")
    after_q = secrets.writing(texts)[secrets.BASE64.index("Q")]
    seen, unseen = (after_q[secrets.BASE64.index(c)] for c in "ay")
    assert seen > unseen
    assert all(after_q[secrets.BASE64.index(chr(97 + i))] == seen for i in range(24))
