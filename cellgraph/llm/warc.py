"""Web archives: pages written as WARC records, and read back by byte ranges.

Writing gives an index with the place, URL and payload digest of every record.
Reading starts from the index: the selected rows are sorted by their place, and
records that lie close together are fetched in one read.  A page whose payload
equals that of another is stored as a revisit record without the payload.

Archives are gzip files with one member per record, as archive tools expect.  A
task that runs again after a failure writes a new file; the index names only
files of tasks that succeeded.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.session import Workspace

INDEX = "record_id long, url string, digest string, record_type string, archive string, offset long, length long"
RECORD = "record_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload string"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
# Records up to this far apart are fetched together, in reads of at most so many bytes.
GAP, RANGE = 64 << 10, 8 << 20
# Bytes of one archive that a reading task takes.
SPAN = 16 << 20


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", folder)))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch, which keeps large ids exact beside nulls."""
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, {"long": pa.int64(), "string": pa.string()}[t]) for c, t in zip(columns, types)], names=names)


def _urn(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(record_id, url, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record.  A revisit, which ``refers_to`` another, holds the response's headers only."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return "\r\n".join(lines).encode() + END + block + END


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from the bytes of one record."""
    head, _, block = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(END)
    size = int(re.search(rb"(?i)\r\nContent-Length: (\d+)", http)[1])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = _id(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
    text = payload.decode() if refers_to is None else None
    return _id(fields["WARC-Record-ID"]), fields["WARC-Type"], fields.get("WARC-Target-URI"), refers_to, size, digest, text


def find_revisits(pages: DataFrame, work: Workspace, least_bytes: int = 1000) -> DataFrame:
    """``(id, digest, refers_to)`` of every page whose payload another page of larger id also has.

    Payloads under ``least_bytes`` are always stored.
    """
    marked = work.keep(pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest"), "digests")
    shared = work.keep(
        marked.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared"
    )
    return work.keep(marked.join(shared, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct(), "revisits")


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_bytes: int = 1000,
) -> DataFrame:
    """Writes one WARC record per row and returns the index of the archives.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    largest id is stored and the others refer to it.  A null payload is empty, a
    null URL is left out of the record, and a page without an id is always
    stored.  ``date`` is the capture date written to the records.  Other columns
    are ignored.  An empty table gives an empty index.
    """
    work = Workspace(pages.sparkSession, "warc")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    # An id may stand for several pages, so the digest is part of the key.
    records = rows.join(find_revisits(rows, work, least_bytes), ["id", "digest"], "left")
    folder = f"{work.folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        files.create_dir(root, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                index = []
                for record_id, url, payload, size, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    member = gzip.compress(record_bytes(record_id, url, payload.encode(), size, digest, refers_to, date), 3, mtime=0)
                    out.write(member)
                    index.append((record_id, url, digest, "response" if refers_to is None else "revisit", name, at, len(member)))
                    at += len(member)
                yield _batch(index, INDEX)
        finally:
            if out:
                out.close()

    sized = records.withColumn("size", F.octet_length("payload"))
    lean = sized.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    index = work.keep(lean.select("id", "url", "payload", "size", "digest", "refers_to").mapInArrow(write, INDEX), "index")
    return index.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def _ranges(places: Iterator[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Offset and length of records, sorted, in runs that are worth one read."""
    run: list[tuple[int, int]] = []
    for place in places:
        if run and (place[0] - sum(run[-1]) > GAP or sum(place) - run[0][0] > RANGE):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, with the columns of ``RECORD``.

    Only ``archive``, ``offset`` and ``length`` are read from the index, so any
    selection of its rows will do.  Revisits have a null payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for archive, places in groupby(rows, key=lambda row: row[0]):
                files, path = _files(archive)
                with files.open_input_file(path) as file:
                    for run in _ranges(place[1:] for place in places):
                        start = run[0][0]
                        data = file.read_at(sum(run[-1]) - start, start)
                        yield _batch([parse_record(zlib.decompress(data[at - start : at - start + n], 31)) for at, n in run], RECORD)

    places = index.select("archive", "offset", "length", F.floor(F.col("offset") / SPAN).alias("span"))
    # The index is small beside what it names, so the number of tasks follows the archives' bytes.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // SPAN
    spread = places.repartition(tasks, "archive", "span").sortWithinPartitions("archive", "offset")
    return spread.select("archive", "offset", "length").mapInArrow(read, RECORD)
