"""Writing crawled pages to WARC archives and reading selected records back.

Writing returns an index first: archive, offset, length, URL and payload digest of every record.
Reading sorts the selected index rows and fetches neighbouring records with one range read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.skew import attach

#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000
#: Bytes fetched by one range read at most, and the largest gap read over.
READ_BYTES = 8 << 20
READ_GAP = 64 << 10

INDEX_SCHEMA = "archive string, offset long, length long, url string, payload_digest string"
_RECORD_SCHEMA = "page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
_ID = "urn:x-page:"


def _header(fields: list[tuple[str, str]]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields), "", ""]
    return "\r\n".join(lines).encode()


def record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzipped WARC record of an HTTP response; ``refers_to`` makes it a revisit, which leaves the payload out.

    The crawl keeps no status lines, so every response states 200 and the length and type of its payload.
    """
    name = f"<{_ID}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"
    answer = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    body = "\r\n".join(answer).encode() + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", name),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if url is not None:
        fields.insert(3, ("WARC-Target-URI", "".join(c for c in url if c not in "\r\n")))
    if refers_to is not None:
        fields.insert(3, ("WARC-Refers-To", f"<{_ID}{refers_to}>"))
        fields.insert(3, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return gzip.compress(_header(fields) + body + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """WARC header fields and payload of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page to an archive in ``folder`` and return the index, stored there too.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, that with the largest id is written in
    full and the others as revisits.  Rows that share this largest id are all written in full.  A null
    page is an empty payload.  Each task writes archives of its own; those of failed attempts are
    not in the index.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("html"), F.sha1(text.cast("binary")).alias("digest"))
    keys = rows.where(F.octet_length("html") >= REVISIT_BYTES).select("id", "digest")
    first = keys.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    marked = attach(rows, first, "digest")
    ready = marked.select(
        F.col("id").cast("string").alias("id"), "url", "html", "digest",
        F.when((F.octet_length("html") >= REVISIT_BYTES) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")), F.col("first").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset, index = 0, []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    record = record_bytes(row["id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"])
                    out.write(record)
                    index.append({"archive": name, "offset": offset, "length": len(record), "url": row["url"], "payload_digest": row["digest"]})
                    offset += len(record)
        # The index rows leave only after the archive is closed and complete.
        schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string())])
        yield from pa.Table.from_pylist(index, schema).to_batches()

    ready.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _runs(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted (archive, offset, length) rows in runs that one range read can fetch."""
    run: list[tuple[str, int, int]] = []
    for row in rows:
        if run and (row[0] != run[0][0] or row[1] - run[-1][1] - run[-1][2] > READ_GAP or row[1] + row[2] - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """One row per selected index row: ``page_id`` (text), ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``.

    Size and digest of a stored payload are computed from what was read; a revisit's are those its header names.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            found = []
            for run in _runs(list(zip(*(c.to_pylist() for c in batch.columns), strict=True))):
                start = run[0][1]
                with store.open_input_file(f"{root}/{run[0][0]}") as archive:
                    data = archive.read_at(run[-1][1] + run[-1][2] - start, start)
                for _, offset, length in run:
                    fields, payload = parse_record(data[offset - start : offset - start + length])
                    revisit = fields["WARC-Type"] == "revisit"
                    found.append(
                        {
                            "page_id": _page(fields["WARC-Record-ID"]),
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page(fields.get("WARC-Refers-To", "")),
                            "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                        }
                    )
            names = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
            yield from pa.Table.from_pylist(found, pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])).to_batches()

    ordered = index.select("archive", "offset", "length").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, _RECORD_SCHEMA)


def _page(name: str) -> str | None:
    return name[len(_ID) + 1 : -1] if name.startswith(f"<{_ID}") else None


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """Write every page to WARC archives in ``folder``, read all records back and return one row per page.

    Columns: the id, ``payload_bytes``, ``payload_digest`` (SHA-1 in hexadecimal), ``record_type`` and
    ``refers_to`` (the id that a revisit refers to).  ``folder`` must be new and shared by all executors.
    """
    kind = pages.schema[id_col].dataType
    return read_records(write_archives(pages, folder, id_col), folder).select(
        F.col("page_id").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
