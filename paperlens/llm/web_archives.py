"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block whose first line names the file and
whose second line gives the version and the archive's origin.  Records follow,
each with a header line, a body of the declared length and a line feed.
Version 1 headers have five fields (address, IP, date, type, length), version
2 headers ten (address, IP, date, type, result code, checksum, location,
offset, file name, length); the length is always the last.

For each record the converter makes a WARC record: an identifier derived from
the archive's name and the record's place in it, so that converting again
gives the same one; the date in the WARC format; the type; and SHA-1 digests of
block and payload.  Of captures with equal payloads the latest is kept whole as
``response``, the others become ``revisit`` records that refer to it.

WARC files are written by Spark's text writer, record by record and without
any re-encoding, and read back whole, one archive at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.session import discard, materialise_at, run_folder

RECORDS_PER_ARCHIVE = 5000
#: Fields of the header line by ARC version; the length comes last in both.
_FIELDS = {1: 5, 2: 10}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = "record_id string, uri string, ip string, captured string, http_head binary, payload binary, payload_digest string, is_http boolean, content_type string"


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def warc_date(arc_date: str) -> str:
    """``YYYYMMDDhhmmss`` as ``YYYY-MM-DDThh:mm:ssZ``; short dates are filled up, others count as the year 1."""
    digits = arc_date[:14]
    digits += "00000101000000"[len(digits) :]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return "0001-01-01T00:00:00Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, in order, without its version block.

    Reading follows the declared lengths, so that payloads may hold anything,
    line breaks and header lines included.  A last record that is cut off
    keeps what there is of it; after a header without a valid length nothing
    more can be read.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, version, number = 0, 1, 0
    while at < len(content):
        line_end = content.find(b"\n", at)
        if line_end < 0:
            return
        line = content[at:line_end].rstrip(b"\r")
        if not line:
            at = line_end + 1
            continue
        text = line.decode("utf-8", "surrogateescape")
        is_version_block = text.startswith("filedesc://")
        # Addresses can hold spaces, so fields are counted from the end.
        fields = text.rsplit(" ", _FIELDS[1 if is_version_block else version] - 1)
        if not fields[-1].isdigit():
            return
        start = line_end + 1
        body = content[start : start + int(fields[-1])]
        at = start + int(fields[-1])
        if is_version_block:
            version = 2 if body[:1] == b"2" else 1
            continue
        number += 1
        head, payload = b"", body
        if is_http := body.startswith(b"HTTP/"):
            cut = body.find(b"\r\n\r\n")
            if cut >= 0:
                head, payload = body[: cut + 4], body[cut + 4 :]
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}",
            "uri": fields[0].encode("utf-8", "surrogateescape").decode("utf-8", "replace"),
            "ip": fields[1] if len(fields) > 1 else "",
            "captured": warc_date(fields[2] if len(fields) > 2 else ""),
            "http_head": head,
            "payload": payload,
            "payload_digest": digest(payload),
            "is_http": is_http,
            "content_type": fields[3] if len(fields) > 3 else "",
        }


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC files given as rows ``(path, content)``, as Spark's ``binaryFile`` source gives them."""
    names = [field.split(" ")[0] for field in _RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.binary() if n in ("http_head", "payload") else pa.bool_() if n == "is_http" else pa.string()) for n in names]
        )
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                for record in arc_records((path or "").rsplit("/", 1)[-1], content or b""):
                    rows.append(record)
                    held += len(record["payload"])
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(run, _RECORD_SCHEMA)


def _warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A record up to the line break that ends it; the writer's line separator is the last one."""
    lines = [f"{k}: {v}" for k, v in [*headers, ("Content-Length", str(len(block)))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n"


def write_warc(records: DataFrame, path: str, min_payload_bytes: int = 0) -> None:
    """Write records as gzipped WARC files to the new folder ``path``.

    Of records with equal payloads of at least ``min_payload_bytes``, the one
    captured last (of several, the one with the greatest identifier) is
    written whole; the others become revisit records without payload.
    """
    scratch = run_folder(records.sparkSession, "web_archives")
    records = materialise_at(records, f"{scratch}/records")  # parsed and digested once, read twice
    long_enough = F.octet_length("payload") >= min_payload_bytes
    # Only payloads that repeat are needed on the other side of the join.
    repeated = materialise_at(
        records.filter(long_enough)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("captured", "record_id", "uri")).alias("kept"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("payload_digest", "kept"),
        f"{scratch}/repeated",
    )
    joined = records.join(repeated, "payload_digest", "left")
    revisits = F.coalesce(long_enough & (F.col("record_id") != F.col("kept.record_id")), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                out = []
                for r in batch.slice(a, 500).to_pylist():
                    head = [
                        ("WARC-Type", "revisit" if r["revisit"] else "response" if r["is_http"] else "resource"),
                        ("WARC-Record-ID", f"<{r['record_id']}>"),
                        ("WARC-Date", r["captured"]),
                        ("WARC-Target-URI", r["uri"]),
                        ("WARC-IP-Address", r["ip"]),
                        ("WARC-Payload-Digest", f"sha1:{r['payload_digest']}"),
                        ("Content-Type", "application/http; msgtype=response" if r["is_http"] else r["content_type"]),
                    ]
                    block = r["http_head"] + (r["payload"] or b"")
                    if r["revisit"]:
                        kept = r["kept"]
                        head += [
                            ("WARC-Profile", _REVISIT_PROFILE),
                            ("WARC-Refers-To", f"<{kept['record_id']}>"),
                            ("WARC-Refers-To-Target-URI", kept["uri"]),
                            ("WARC-Refers-To-Date", kept["captured"]),
                        ]
                    out.append(_warc_record([*head, ("WARC-Block-Digest", f"sha1:{digest(block)}")], block))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    lean = joined.withColumn("revisit", revisits).withColumn("payload", F.when(~F.col("revisit"), F.col("payload")))
    # A cast from binary keeps the bytes as they are, and so does the text writer.
    lines = lean.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)
    discard(records.sparkSession, f"{scratch}/records")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        cut = content.index(b"\r\n\r\n", at)
        lines = content[at:cut].decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        start = cut + 4
        end = start + int(headers["content-length"])
        yield headers, content[start:end]
        at = end + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in a folder: type, identifiers, dates, digest and payload."""
    columns = ["record_type", "record_id", "uri", "captured", "payload_digest", "refers_to", "refers_to_date", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.string()) for c in columns])
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows = []
                for h, block in warc_records(content):
                    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
                    rows.append(
                        {
                            "record_type": h["warc-type"],
                            "record_id": h["warc-record-id"].strip("<>"),
                            "uri": h["warc-target-uri"],
                            "captured": h["warc-date"],
                            "payload_digest": h["warc-payload-digest"].removeprefix("sha1:"),
                            "refers_to": h.get("warc-refers-to", "").strip("<>") or None,
                            "refers_to_date": h.get("warc-refers-to-date"),
                            "payload": None if h["warc-type"] == "revisit" else payload,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def convert(archives: DataFrame, path: str, min_payload_bytes: int = 0) -> DataFrame:
    """Convert ARC files, rows ``(path, content)``, to WARC files in the new folder ``path`` and read them back."""
    write_warc(read_arc(archives), path, min_payload_bytes)
    return read_warc(archives.sparkSession, path)
