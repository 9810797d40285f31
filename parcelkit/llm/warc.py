"""Write web pages to WARC archives and read archives in parallel, by byte range.

Every record is a gzip member of its own, so a reader can start anywhere: it scans
for the gzip magic number, accepts a place only if the bytes there decode to a WARC
header, and owns the records that start inside its range. Pages whose content another
page already has become revisit records without content.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.joins import sized_join
from parcelkit.session import checkpoint_dir, cut_lineage
from parcelkit.sources.tables import read_table

RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 20
# Larger archives give each task several ranges.
MOST_TASKS = 20_000
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def header(fields: dict[str, object]) -> bytes:
    """Header lines; white space and control characters in values become one space."""
    lines = [f"{name}: {re.sub(r'[\x00-\x20\x7f]+', ' ', str(v)).strip()}" for name, v in fields.items() if v is not None]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record(page_id, url, payload: bytes, sha1: str, refers_to, date: str) -> bytes:
    """One record as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\n" + header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + header(fields) + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns path, bytes, records.

    Each task writes one file under a name of its own. Only files of tasks that
    finished are in the result, so what a lost task left behind is never read. Of pages
    with equal content of at least ``least_bytes`` bytes, the one with the smallest id
    holds it and the others refer to it. A null html is empty. An empty table gives no
    archives.
    """
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = texts.groupBy(F.col("sha1").alias("_sha1")).agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(first.filter("_n > 1").drop("_n"))
    later = (F.col("_first") < F.col("page_id")) & (F.octet_length("html") >= least_bytes)
    # Few repeated contents are sent to the pages; only a long list makes the pages themselves move.
    linked = sized_join(texts, repeated, F.col("sha1") == F.col("_sha1"), "left").select(
        "page_id", "url", "html", "sha1", F.when(later, F.col("_first")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, size, records, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, sha1, refers_to = (v.as_py() for v in row)
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(name, compression=None)
                member = record(page_id, url, html.encode(), sha1, refers_to, date)
                out.write(member)
                size, records = size + len(member), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size], "records": [records]})

    return cut_lineage(linked.mapInArrow(run, "path string, bytes long, records long"))


class Window:
    """A moving view of a file that reads on when it is asked for bytes further on."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""

    def at(self, place: int) -> bytes:
        """The bytes read so far from ``place`` on; more are read if there are none. Empty at the end."""
        if not self.start <= place < self.start + len(self.data):
            self.start, self.data = place, self.file.read_at(READ_BYTES, place)
        return self.data[place - self.start :]


def next_candidate(window: Window, place: int, end: int) -> int | None:
    """The next place before ``end`` with the gzip magic number."""
    tail = len(GZIP_MAGIC) - 1
    while place < end:
        data = window.at(place)
        if len(data) <= tail:
            window.start, window.data = place, window.file.read_at(READ_BYTES, place)
            data = window.data
            if len(data) <= tail:
                return None
        found = data.find(GZIP_MAGIC)
        if found >= 0:
            return place + found if place + found < end else None
        place += len(data) - tail
    return None


def read_member(window: Window, place: int) -> tuple[bytes, int] | None:
    """(content, place after it) of the gzip member at ``place`` if it holds a WARC record."""
    unpacker, parts, size, checked = zlib.decompressobj(31), [], 0, False
    while not unpacker.eof:
        data = window.at(place)
        if not data:
            return None
        try:
            part = unpacker.decompress(data)
        except zlib.error:
            return None
        place += len(data) - len(unpacker.unused_data)
        parts.append(part)
        size += len(part)
        if not checked and size >= len(RECORD_START):
            if not b"".join(parts).startswith(RECORD_START):
                return None
            checked = True
    return (b"".join(parts), place) if checked else None


def parse_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(content: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA``; digest and length are those of the full payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    payload, kind = block, fields.get("warc-type")
    length = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = parse_fields(http).get("content-length")
    if kind == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        size = int(length) if length and length.isdigit() else None
        payload = None
    else:
        import hashlib

        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    ids = [fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
    return ids[0], kind, fields.get("warc-target-uri"), ids[1], digest, size, payload


def records_in_range(file, start: int, end: int) -> Iterator[tuple]:
    """The records that start in [start, end), the last one read to its own end."""
    window, place = Window(file, start), start
    while (candidate := next_candidate(window, place, end)) is not None:
        member = read_member(window, candidate)
        if member is None:
            place = candidate + 1
            continue
        yield parse_record(member[0])
        place = member[1]


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives listed in ``files`` (path, bytes), by tasks of ``range_bytes``.

    ``folder`` tells in which file system the paths lie. Bytes that are no record, such as
    a damaged member, are skipped.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    # The list of ranges is tiny for what it stands for, so the number of tasks comes from the bytes behind it.
    total = files.agg(F.sum("bytes")).first()[0] or 0
    tasks = min(total // range_bytes + 1, MOST_TASKS)
    ranges = files.select("path", F.explode(starts).alias("start")).repartition(tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        names = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, size = [], 0
                with store.open_input_file(path) as file:
                    for row in records_in_range(file, start, start + range_bytes):
                        held.append(row)
                        size += len(row[6] or b"")
                        if size > 4 * READ_BYTES or len(held) >= 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return ranges.mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared folder and list what the archives hold."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    page = [F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long") for c in ("record_id", "refers_to")]
    return records.select(
        page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to")
    )
