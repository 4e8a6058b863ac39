"""Web archives (WARC) written with an index, and read back by byte ranges.

Every task writes one archive, a compressed member per record, and returns an index row per
record: file, offset, length, URL and digest. Reading starts from the index: the selected
records are sorted by place, ranges that lie close together are read at once, and each record is
taken apart from its own bytes. Pages with the same payload share one full record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewire.llm.storage import fresh_folder, stored

INDEX = (
    "page_id long, url string, payload_digest string, payload_bytes long, record_type string, "
    "refers_to long, file string, offset long, length long"
)
RECORDS = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"
#: Ranges no further apart than this are read at once, up to so many bytes.
GAP, MOST = 64 * 1024, 8 * 1024 * 1024
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_bytes(row: dict) -> bytes:
    """One WARC record, compressed on its own. White space in a URL is escaped."""
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "") or f"urn:page:{row['page_id']}"
    revisit = row["record_type"] == "revisit"
    block = HTTP + (b"" if revisit else (row["html"] or "").encode())
    fields = [
        ("WARC-Type", row["record_type"]),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], url, row['payload_digest'])))}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
        ("X-Payload-Length", row["payload_bytes"]),
        ("X-Page-ID", "" if row["page_id"] is None else row["page_id"]),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if revisit:
        fields.insert(4, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.insert(5, ("X-Refers-To-Page", row["refers_to"]))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_record(data: bytes) -> dict:
    """What a record says of its page; the payload of a response is its HTTP body, which must have
    the digest and size that were recorded."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    recorded = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    if not revisit and (hashlib.sha1(body).hexdigest(), len(body)) != recorded:
        raise ValueError(f"the payload of page {fields['X-Page-ID']} is damaged")
    return {
        "page_id": int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["X-Refers-To-Page"]) if revisit else None,
        "payload_digest": recorded[0],
        "payload_bytes": recorded[1],
        "payload": None if revisit else body.decode(),
    }


def mark_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, html) with digest, size, record_type and refers_to.

    Of equal payloads of ``least`` bytes or more, the page with the largest id is the response
    and the others revisit it. Smaller payloads are always responses, null html is an empty
    payload, and a page without an id is a response too.
    """
    payload = F.coalesce("html", F.lit(""))
    described = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
        F.sha1(payload.cast("binary")).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    shared = (  # one row for each payload that several pages have
        described.where((F.col("payload_bytes") >= least) & F.col("page_id").isNotNull())
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1").drop("pages")
    )
    revisit = F.col("page_id") < F.col("response")
    return (
        described.join(shared, F.col("payload_digest") == F.col("digest"), "left")
        .withColumns({
            "record_type": F.when(revisit, "revisit").otherwise("response"),
            "refers_to": F.when(revisit, F.col("response")),
        })
        .drop("digest", "response")
    )


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``mark_revisits`` under ``folder``, a file per task, and return the
    index. ``folder`` is a URI that all executors reach. A repeated task writes a new file, and
    the stored index names only files that were finished."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        out, name, offset = None, f"{uuid.uuid4().hex}.warc.gz", 0
        try:
            for batch in batches:
                rows = []
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    if out is None:
                        files.create_dir(root, recursive=True)
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    data = record_bytes(row)
                    out.write(data)
                    del row["html"]
                    rows.append(row | {"file": name, "offset": offset, "length": len(data)})
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(rows, schema)
        finally:
            if out is not None:
                out.close()

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in INDEX.split(", "))])
    return stored(records.mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str, task_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Read the records that ``index`` selects: a row each, with the payload of responses.

    A task reads about ``task_bytes`` of archives. Damaged records fail the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            group: list[tuple[int, int]] = []
            name = None
            for at in (*zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True), None):
                end = group[-1][0] + group[-1][1] if group else 0
                if group and (at is None or at[0] != name or at[1] - end > GAP or at[1] + at[2] - group[0][0] > MOST):
                    with files.open_input_file(f"{root}/{name}") as file:
                        file.seek(group[0][0])
                        data = file.read(end - group[0][0])
                    first = group[0][0]
                    yield pa.RecordBatch.from_pylist(
                        [parse_record(data[start - first : start - first + size]) for start, size in group], schema
                    )
                    group = []
                if at is not None:
                    name = at[0]
                    group.append(at[1:])

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORDS.split(", "))])
    places = index.select("file", "offset", "length")
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // task_bytes)
    # A given number, as the index alone is so small that one task would get all of it.
    placed = places.repartitionByRange(max(1, tasks), "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Write ``pages`` to archives in a new shared folder; returns the index and the folder."""
    folder = fresh_folder(pages.sparkSession, "archives")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    return write_archives(mark_revisits(pages), folder), folder
