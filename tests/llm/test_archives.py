"""ARC files written by the test, converted and read back."""

import gzip

from tidings.llm import archives

PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records):
    """An ARC file with invented captures: (url, date, block)."""
    more = "200 - - 0 f.arc " if version == 2 else ""
    head = f"{version} 0 test\nURL\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20000101000000 text/plain {len(head)}\n".encode() + head + b"\n"
    for url, date, block in records:
        out += f"{url} 192.0.2.1 {date} text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def test_conversion(spark, tmp_path):
    same = b"<p>" + b"x" * 200 + b"\r\nWARC/1.1\r\n\r\n</p>"
    one = [("http://a.test/b c", "20010101000000", PAGE + same), ("http://a.test/2", "20010102000000", PAGE + b"tiny")]
    two = [("http://b.test/", "20000101000000", PAGE + same), ("http://b.test/2", "20010103000000", PAGE + b"tiny"),
           ("http://b.test/3", "20010104000000", PAGE), ("dns:b.test", "20010105000000", b"b.test 192.0.2.1")]
    (tmp_path / "one.arc").write_bytes(arc(1, one))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(2, two)))
    files = spark.createDataFrame([(str(tmp_path / n),) for n in ("one.arc", "two.arc.gz")] + [(None,)], "path string")
    written = archives.convert_arcs(files, str(tmp_path / "out"))
    assert written.count() == 2
    got = {r["url"]: r for r in archives.read_warcs(written).collect()}
    assert {u: r["record_type"] for u, r in got.items()} == {
        "http://a.test/b c": "revisit", "http://a.test/2": "response", "http://b.test/": "response",
        "http://b.test/2": "response", "http://b.test/3": "response", "dns:b.test": "resource"}
    first, again = got["http://b.test/"], got["http://a.test/b c"]
    assert bytes(first["payload"]) == same and again["payload"] is None
    assert (again["payload_digest"], again["payload_bytes"]) == (first["payload_digest"], len(same))
    assert (again["refers_to"], again["refers_to_date"]) == (first["record_id"], first["date"])
    assert archives.convert_arcs(files.limit(0), str(tmp_path / "none")).count() == 0
