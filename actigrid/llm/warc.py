"""Web archives (WARC): writing with de-duplicated payloads, and a splittable reader.

Each record is a gzip member of its own. A reading task gets a byte range, looks for the gzip
magic, takes a place for a record only if it decodes to a WARC header, and owns the records that
start inside its range, reading past its end to finish the last one.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import new_folder, stored

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20  # of an archive, read by a task
REVISIT_BYTES = 1000  # payloads from this size on are stored once
_STEP, _PIECE = 1 << 20, 1 << 16  # read beyond a range and decoded at once
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A gzipped response, or a revisit of ``refers_to`` that leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(content),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n", compresslevel=3, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of (record_id, url, payload, digest, refers_to); returns (path, bytes).

    Every attempt of a task writes a file of its own, and only the files of the attempts that
    counted are in the returned table.
    """

    def write(batches):
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "url", "payload", "digest", "refers_to")), strict=True):
                    size += out.write(record_bytes(row[0], row[1], row[2] or b"", row[3], row[4]))
        yield pa.record_batch([[path], [size]], ["path", "bytes"])

    return stored(pages.mapInArrow(write, "path string, bytes long"), "archives")


def _members(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """The decoded records that begin at ``start`` to ``end`` - 1."""
    data, at = file.read_at(min(end + len(MAGIC) - 1, size) - start, start), 0

    def more() -> bool:
        nonlocal data
        extra = file.read_at(max(0, min(_STEP, size - start - len(data))), start + len(data))
        data += extra
        return bool(extra)

    while 0 <= (at := data.find(MAGIC, at)) < end - start:
        if len(data) - at < 1024:
            more()
        try:
            valid = zlib.decompressobj(31).decompress(data[at : at + 1024], 7) == b"WARC/1."
        except zlib.error:
            valid = False
        if not valid:  # the magic came up within compressed data
            at += 1
            continue
        decoder, parts = zlib.decompressobj(31), []
        while not decoder.eof:
            if at >= len(data) and not more():
                raise ValueError("an archive ends within a record")
            parts.append(decoder.decompress(data[at : at + _PIECE]))
            at = min(at + _PIECE, len(data))
        at -= len(decoder.unused_data)
        yield b"".join(parts)


def parsed(record: bytes) -> dict:
    """The fields of a record; a response's payload is checked against its digest."""
    head, _, content = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = content[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, folder: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives (path, bytes) in ``folder``, by byte ranges.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest (SHA-1)
    and, unless ``payloads`` is false, payload (null for revisits).
    """
    schema = _RECORD if payloads else _RECORD.removesuffix(", payload binary")
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches):
        files, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for piece in batch.to_pylist():
                with files.open_input_file(piece["path"]) as file:
                    held, size = [], 0
                    for record in _members(file, piece["start"], piece["start"] + range_bytes, piece["bytes"]):
                        held.append({k: v for k, v in parsed(record).items() if k in names})
                        size += len(record)
                        if size > _STEP:
                            yield _batch(held, names)
                            held, size = [], 0
                    yield _batch(held, names)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.select("path", "bytes", F.explode(starts).alias("start"))
    # A row is a few bytes but stands for much reading, so the number of tasks is explicit.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)


def archived(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page in ``folder``, storing equal payloads once; returns (path, bytes).

    Among pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest id is
    the response and the others revisit it; shorter payloads are all responses. A null payload is
    empty. Rows that repeat an id and payload are alike. A row without an id is a response unless
    a page with an id has its payload. Other columns are not read.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("id", "digest")
    last = long.groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only ids and digests are joined by digest; pages then find their originals by id, evenly spread.
    revisits = long.join(last, "digest").where("id < last or id is null").distinct()
    on = pages["id"].eqNullSafe(revisits["id"]) & (pages["digest"] == revisits["digest"])
    found = pages.join(revisits, on, "left").select(pages["*"], "last")

    def name(column: str):
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    return write_archives(found.select(F.coalesce(name("id"), F.lit("urn:page:")).alias("record_id"), "url", "payload", "digest", name("last").alias("refers_to")), folder)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the records back."""
    archives = new_folder(spark, "warc")
    written = archived(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    page = F.substring_index("record_id", ":", -1).try_cast("long").alias("page_id")
    original = F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to")
    return read_archives(written, archives, payloads=False).select(page, "payload_bytes", "payload_digest", "record_type", original)


#: What ``archive_round_trip`` returns (DuckDB dialect).
ARCHIVE_SQL = """
WITH p AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), l AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last FROM p
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < last THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN payload_bytes >= 1000 AND page_id < last THEN last END AS refers_to
FROM l
"""
