"""Web archives (WARC) whose records can be read one by one.

Records are first written as one gzip stream per file, as many tools do.  The
normaliser inflates each stream once, writes every record again as a gzip
member of its own, and puts an index of offsets beside the file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import small, stored
from shelfline.session import state_path

#: Shorter payloads are always stored.
REVISIT_BYTES = 100
_LEVEL = 1
_FILES = "path string, index_path string, records bigint"
_RECORDS = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint, payload binary"


def place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a URI as Spark writes it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", path))


def warc_record(record_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response with its payload, or a revisit of ``refers_to`` without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if record_id is None else record_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]+", "%0A", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers, body and all bytes of the next record; None at the end."""
    head = [stream.readline()]
    if not head[0]:
        return None
    if not head[0].startswith(b"WARC/"):
        raise ValueError("no WARC record begins here")
    while head[-1] not in (b"\r\n", b""):
        head.append(stream.readline())
    fields = {k.lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in head[1:-1])}
    body = stream.read(int(fields["content-length"]))
    return fields, body, b"".join(head) + body + stream.read(4)


def parse(fields: dict[str, str], body: bytes) -> dict:
    """A record's row; a revisit has the payload's size and digest but no payload."""
    http, _, payload = body.partition(b"\r\n\r\n")
    name = lambda value: re.sub(r"^<urn:page:(.*)>$", r"\1", value) or None if value is not None else None
    revisit = fields["warc-type"] == "revisit"
    size = int(re.search(rb"(?i)content-length: *([0-9]+)", http)[1]) if revisit else len(payload)
    digest = fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return {"record_id": name(fields["warc-record-id"]), "record_type": fields["warc-type"], "refers_to": name(fields.get("warc-refers-to")),
            "url": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload}


def write_whole(path: str, make) -> None:
    """Let ``make(file)`` write a new file that gets its name only when complete."""
    system, path = place(path)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        make(out)
    system.move(part, path)


def normalise(stream_path: str, path: str, index_path: str) -> int:
    """Rewrite a one-stream archive as one member per record, with an index of (record id, offset, length) lines."""
    index = []

    def members(out) -> None:
        system, source = place(stream_path)
        offset = 0
        with system.open_input_stream(source, compression=None) as raw, gzip.open(raw) as stream:
            while (record := read_record(stream)) is not None:
                member = gzip.compress(record[2], _LEVEL, mtime=0)
                out.write(member)
                index.append(json.dumps([record[0]["warc-record-id"], offset, len(member)]) + "\n")
                offset += len(member)

    write_whole(path, members)
    write_whole(index_path, lambda out: out.write("".join(index).encode()))
    return len(index)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row under ``folder``; return the files (path, index_path, records).

    A null payload counts as empty.  Of records with equal payloads of at least
    100 bytes the one with the smallest id is stored in full and the others
    refer to it.  Rows without an id are stored in full, and rows that repeat an
    id are records of their own.  A task that runs
    again writes new files, and only files in the returned table count.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    digests = stored(pages.select("id", "digest", F.octet_length("html").alias("size")), "digests")
    long = digests.where((F.col("size") >= REVISIT_BYTES) & F.col("id").isNotNull())
    firsts = long.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last").select("digest", "first")
    revisits = long.join(small(stored(firsts, "first-payloads")), "digest").where("id <> first").select("id", "digest", "first").distinct()
    pages = pages.join(small(stored(revisits, "revisits")), ["id", "digest"], "left")
    place(folder)[0].create_dir(place(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"

        def one_stream(out) -> None:
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=_LEVEL, mtime=0) as stream:
                for batch in batches:
                    for row in zip(*(c.to_pylist() if k != 2 else c.cast(pa.large_binary()).to_pylist() for k, c in enumerate(batch.columns))):
                        record_id, url, payload, first = row
                        stream.write(warc_record(record_id, url, payload, hashlib.sha256(payload).hexdigest(), first, date))

        write_whole(f"{name}.stream.gz", one_stream)
        n = normalise(f"{name}.stream.gz", f"{name}.warc.gz", f"{name}.index")
        system, made_here = place(f"{name}.stream.gz")
        system.delete_file(made_here)
        yield pa.RecordBatch.from_pydict({"path": [f"{name}.warc.gz"], "index_path": [f"{name}.index"], "records": [n]})

    return stored(pages.select("id", "url", "html", "first").mapInArrow(write, _FILES), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives, each read by its place in the index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index_path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, index = place(index_path)
                with system.open_input_stream(index, compression=None) as lines:
                    places = [json.loads(line) for line in lines.read().splitlines()]
                with system.open_input_file(place(path)[1]) as archive:
                    for low in range(0, len(places), 200):
                        rows = []
                        for _, offset, length in places[low : low + 200]:
                            archive.seek(offset)
                            fields, body, _ = read_record(io.BytesIO(gzip.decompress(archive.read(length))))
                            rows.append(parse(fields, body))
                        yield pa.RecordBatch.from_pylist(rows, pa.schema([(k, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[v]) for k, v in (c.split() for c in _RECORDS.split(", "))]))

    n = max(1, files.count())
    return files.select("path", "index_path").repartition(n).mapInArrow(read, _RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives that all executors share."""
    return state_path(pages.sparkSession, f"archives-{uuid.uuid4().hex}")
