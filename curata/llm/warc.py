"""Write pages as WARC archives and read them back as a table of chunks.

Payloads that another record already holds are written as revisit records without a
body.  Reading streams each archive: a record of any size comes out as rows of at most
``chunk_bytes``, numbered within the record, each with the length and SHA-1 digest of the
payload up to there.  No step holds a whole record besides the input's own cell.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import uuid
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import fresh_dir, materialize, work_root

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk_no long, payload_bytes long, "
    "payload_digest string, last boolean, data binary"
)


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _open(path: str, write: bool = False):
    files, name = pyarrow.fs.FileSystem.from_uri(path)
    if not write:
        return files.open_input_stream(name, compression=None)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    return files.open_output_stream(name, compression=None)


def _record_head(page_id, url, kind: str, refers_to, digest: str, size: int, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if kind == 'response' else 0)}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if kind == "revisit":
        fields += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http


def write_archives(
    pages: DataFrame,
    out_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
    date: str | None = None,
) -> DataFrame:
    """Write one record per page to gzipped archives under ``out_dir``; returns their ``path`` and ``records``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    largest id is a response and the others revisit it.  A null payload is empty; a null
    url is left out; a null id refers to a page with an id if there is one of equal
    payload.  Rows that share the largest id are all responses.  ``out_dir`` must be a
    path or URI that all executors can write to.  A task that is run again writes new
    files, and only those of the finished run are returned.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    first = rows.groupBy("sha1", "size").agg(F.max("page_id").alias("first"))
    is_response = F.col("page_id").eqNullSafe(F.col("first")) | (F.col("size") < least_revisit_bytes)
    typed = rows.join(first, ["sha1", "size"]).select(
        "page_id",
        "url",
        F.when(~is_response, F.col("first")).alias("refers_to"),
        "sha1",
        "size",
        F.when(is_response, F.col("payload")).alias("payload"),
    )

    def write(batches):
        done, out, path, written, records = [], None, "", 0, 0
        for batch in batches:
            texts = batch.column(5).cast(pa.large_binary())
            for i, (page_id, url, refers_to, sha1, size) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True)):
                if out is None:
                    path, written, records = f"{out_dir}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = _open(path, write=True)
                kind = "response" if texts[i].is_valid else "revisit"
                member = zlib.compressobj(1, wbits=31)
                digest = base64.b32encode(sha1).decode()
                parts = [member.compress(_record_head(page_id, url, kind, refers_to, digest, size, date))]
                if kind == "response" and size:
                    body = memoryview(texts[i].as_buffer())
                    for at in range(0, size, CHUNK_BYTES):
                        parts.append(member.compress(body[at : at + CHUNK_BYTES]))
                        written += out.write(parts.pop(0))
                parts += [member.compress(b"\r\n\r\n"), member.flush()]
                written += out.write(b"".join(parts))
                records += 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    done.append((path, records))
                    out = None
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array([p for p, _ in done], pa.string()), "records": pa.array([n for _, n in done], pa.int64())}
        )

    return materialize(typed.mapInArrow(write, "path string, records long"), "archives")


def _headers(lines) -> dict[str, str]:
    out = {}
    while (line := lines.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _chunks(path: str, chunk_bytes: int, with_data: bool):
    """All rows of one archive."""
    with _open(path) as raw, gzip.GzipFile(fileobj=raw) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            record = _headers(archive)
            size, kind = int(record["content-length"]), record["warc-type"]
            before = archive.tell()
            archive.readline()
            http = _headers(archive)
            left = size - (archive.tell() - before)
            page_id, refers_to = _page(record["warc-record-id"]), _page(record.get("warc-refers-to"))
            stated = record["warc-payload-digest"].removeprefix("sha1:")
            if kind == "revisit":
                yield page_id, kind, refers_to, 0, int(http["content-length"]), stated, True, None
                continue
            sha1, seen, number = hashlib.sha1(), 0, 0
            while True:
                data = archive.read(min(left, chunk_bytes))
                if left and not data:
                    raise ValueError(f"{path} ends within record {page_id}")
                sha1.update(data)
                seen, left = seen + len(data), left - len(data)
                digest = _digest(sha1)
                if not left and digest != stated:
                    raise ValueError(f"record {page_id} in {path} doesn't have the digest it states")
                yield page_id, kind, refers_to, number, seen, digest, not left, data if with_data else None
                number += 1
                if not left:
                    break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The records of archives (rows with ``path``) as chunks; see CHUNKS for the columns.

    A record's last chunk has the length and digest of its full payload.  Revisits have
    one row without data, with the length and digest of what they refer to.  Raises if a
    payload doesn't have the digest that its record states.
    """
    names = CHUNKS.replace(",", "").split()[::2]
    schema = pa.schema(
        zip(
            names,
            (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()),
            strict=True,
        )
    )

    def read(batches):
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in _chunks(path, chunk_bytes, with_data):
                    rows.append(dict(zip(names, row, strict=True)))
                    held += 200 + len(row[-1] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    cores = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path").repartition(max(cores, archives.count())).mapInArrow(read, CHUNKS)


def archive_folder(documents: DataFrame) -> str:
    """A new folder for archives that all executors share."""
    work_root(documents.sparkSession)
    return fresh_dir(documents.sparkSession, "warc")
