"""Conversion of legacy ARC web archives to WARC, and reading of WARC files.

Archives are read and written inside Spark tasks, one file at a time and one
record at a time, through any file system that ``pyarrow`` can open. A task that is run
again writes under a new name; only files in the returned table count.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize

# Fields of a record's header line by version of the ARC format.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_BYTES = 100      # payloads from this size on are stored once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH = 500
INDEX = ("file string, record_id string, url string, date string, warc_type string, payload_bytes long, "
         "payload_digest string")
WARC = ("file string, record_id string, url string, date timestamp, record_type string, payload_bytes long, "
        "payload_digest string, refers_to string, refers_to_url string, refers_to_date timestamp, http_head string, payload binary")


def open_input(path: str) -> BinaryIO:
    """A file's content from its start, unpacked if it is compressed."""
    system, name = fs.FileSystem.from_uri(path)
    file = system.open_input_stream(name, compression=None)
    return gzip.GzipFile(fileobj=file) if name.endswith(".gz") else file


def open_output(folder: str, name: str) -> tuple[str, BinaryIO]:
    """A new file in a folder, which is made if it is missing, and its path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's head, with the empty line that ends it, and its payload; other blocks have no head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap:
        head, gap, payload = block.partition(b"\n\n")
    return head + gap, payload


def read_arc(path: str) -> Iterator[dict]:
    """Records of an ARC file: the header line's fields, ``block`` and a stable ``record_id``.

    The first record describes the file and names the format's version, which says
    what the header lines hold. A block is as long as declared, whatever it contains.
    """
    fields, number = ARC_FIELDS["1"], 0
    with open_input(path) as file:
        lines = iter(lambda: _line(file), b"")
        for line in lines:
            if not line.strip():
                continue
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            if text.startswith("filedesc:"):
                block = file.read(int(text.rpartition(" ")[2]))
                fields = ARC_FIELDS[block.decode("utf-8", "replace").split(" ", 1)[0].strip()]
                continue
            values = text.rsplit(" ", len(fields) - 1)  # an address may hold spaces
            if len(values) != len(fields) or not values[-1].isdigit():
                raise ValueError(f"{path}: not a header line of this version: {text[:200]}")
            record = dict(zip(fields, values))
            record["block"] = file.read(int(record["length"]))
            if len(record["block"]) != int(record["length"]):
                raise ValueError(f"{path}: the file ends within a record")
            name = f"{path.rpartition('/')[2]} {number} {record['url']} {record['date']}"
            yield record | {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"}
            number += 1


def _line(file: BinaryIO) -> bytes:
    if hasattr(file, "readline") and isinstance(file, gzip.GzipFile):
        return file.readline()
    out = bytearray()
    while (byte := file.read(1)) and byte != b"\n":
        out += byte
    return bytes(out) + byte


def _warc_type(record: dict) -> str:
    return "response" if record["block"].startswith(b"HTTP/") else "resource"


def _warc_date(date: str) -> str:
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(record: dict, original: dict | None) -> bytes:
    """A WARC record for an ARC one; with an ``original`` of the same payload, a revisit without the payload."""
    kind = _warc_type(record)
    head, payload = split_http(record["block"])
    block = head if original else record["block"]
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "revisit" if original else kind, "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": _warc_date(record["date"]), "WARC-Target-URI": record["url"], "WARC-IP-Address": record["ip"],
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response" if kind == "response" else record["type"],
        "Content-Length": str(len(block)),
    }
    if original:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{original['record_id']}>",
                    "WARC-Refers-To-Target-URI": original["url"],
                    "WARC-Refers-To-Date": _warc_date(original["date"]), "WARC-Payload-Length": str(len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def index_arcs(files: DataFrame) -> DataFrame:
    """One row for each record of the ARC files in ``files`` (path): where it is, and its payload's size and SHA-256."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            rows = []
            for record in read_arc(path):
                payload = split_http(record["block"])[1]
                rows.append((path, record["record_id"], record["url"], record["date"], _warc_type(record),
                             len(payload), hashlib.sha256(payload).hexdigest()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    return files.select("path").mapInPandas(scan, INDEX)


def revisits(index: DataFrame) -> DataFrame:
    """Records whose payload an earlier one has too, with that one as ``original``.

    Of equal payloads of at least ``REVISIT_BYTES`` the first by date, then
    address and record id, is the original. Copies are counted per digest before they are joined.
    """
    pages = index.where((F.col("warc_type") == "response") & (F.col("payload_bytes") >= REVISIT_BYTES))
    first = pages.groupBy("payload_digest").agg(
        F.min(F.struct("date", "url", "record_id")).alias("original"), F.count("*").alias("n")).where("n > 1")
    return (pages.join(first, "payload_digest").where(F.col("record_id") != F.col("original.record_id"))
            .select("file", "record_id", "original"))


def convert_arcs(files: DataFrame, folder: str) -> DataFrame:
    """Convert the ARC files in ``files`` (path) to compressed WARC files in ``folder``.

    Returns the files written (path, source, records). Repeated and null paths
    count once or not at all; without files nothing is written. Empty payloads,
    and records that are no HTTP responses, are converted like others.
    """
    paths = materialize(files.select("path").dropna().distinct(), "arcs")
    tasks = max(1, min(paths.count(), 10_000))
    index = materialize(index_arcs(paths.repartition(tasks)), "arc-index")
    found = revisits(index).groupBy("file").agg(F.collect_list(F.struct("record_id", "original")).alias("revisits"))
    work = paths.join(found, paths["path"] == found["file"], "left").select("path", "revisits")

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, listed in (row for batch in batches for row in zip(batch["path"], batch["revisits"])):
            originals = {x["record_id"]: x["original"] for x in (listed if listed is not None else [])}
            stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
            target, out = open_output(folder, f"{stem}-{uuid.uuid4().hex[:12]}.warc.gz")
            n = 0
            with out:
                for record in read_arc(path):
                    out.write(gzip.compress(warc_record(record, originals.get(record["record_id"])), 2))
                    n += 1
            yield pd.DataFrame({"path": [target], "source": [path], "records": [n]})

    return materialize(work.repartition(tasks).mapInPandas(convert, "path string, source string, records long"), "warcs")


def read_warcs(files: DataFrame) -> DataFrame:
    """The records of the WARC files in ``files`` (path).

    ``payload_digest`` is computed from the payload where the record has it and
    taken from the header for revisits, as is ``payload_bytes``. Digests are bare
    hexadecimal; a stored digest that disagrees with its payload is an error.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in WARC.split(", ")]
        for path in (path for batch in batches for path in batch["path"]):
            rows = []
            for headers, block in read_warc(path):
                head, payload = split_http(block)
                stated = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:")
                revisit = headers["WARC-Type"] == "revisit"
                digest = stated if revisit else hashlib.sha256(payload).hexdigest()
                if stated and stated != digest:
                    raise ValueError(f"{path}: {headers['WARC-Record-ID']} does not match its digest")
                size = int(headers.get("WARC-Payload-Length", 0)) if revisit else len(payload)
                rows.append((path, headers["WARC-Record-ID"].strip("<>"), headers.get("WARC-Target-URI"),
                             pd.Timestamp(headers["WARC-Date"]), headers["WARC-Type"], size, digest,
                             headers["WARC-Refers-To"].strip("<>") if revisit else None,
                             headers.get("WARC-Refers-To-Target-URI") if revisit else None,
                             pd.Timestamp(headers["WARC-Refers-To-Date"]) if revisit else None,
                             head.decode("utf-8", "replace"), None if revisit else payload))
                if len(rows) >= BATCH:
                    yield _frame(rows, columns)
                    rows = []
            yield _frame(rows, columns)

    return files.select("path").mapInPandas(scan, WARC)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    for name in ("date", "refers_to_date"):
        frame[name] = pd.to_datetime(frame[name], utc=True)
    return frame


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file, by declared lengths."""
    with open_input(path) as file:
        while line := _line(file):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: not a record: {line[:100]!r}")
            headers = {}
            while (line := _line(file)).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name] = value.strip()
            yield headers, file.read(int(headers["Content-Length"]))
