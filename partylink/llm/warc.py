"""WARC archives of web pages with a two-level capture index.

Pages become gzip-compressed WARC records.  Of records with equal payloads
the one with the largest page id holds the payload and the others revisit it.
Tasks write archives straight to shared storage, under names of their own; the
table of captures that Spark commits lists only the files of tasks that
succeeded, so a task that runs again leaves no false record.

The index sorts captures by URL with the host's labels reversed, so a site's
pages lie together.  Every index file holds compressed blocks of ``BLOCK_LINES``
captures and, beside it, a sparse directory with the first key of each block.
A lookup searches the list of files, then one directory, then reads the blocks
that can hold the page, mostly a single one; each record is one more range read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partylink.llm.url_filter import url_host

BLOCK_LINES = 2_000
COMPRESSION = 3
# Compressed records that one task looks up and reads, and the stretch of a file that stays together.
TASK_BYTES = 512 << 20
STRETCH_BYTES = 8 << 20
# Payloads returned in one batch; a longer one is returned alone.
BATCH_BYTES = 32 << 20
# Groups into which pages with one payload are dealt.
SLOTS = 64
END = b"\r\n"


def capture_key(url: Column) -> Column:
    """The URL with its host's labels reversed and the scheme left out, without white space."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*(.*)", 1)
    labels = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    return F.regexp_replace(F.concat(labels, F.lit(")"), F.coalesce(rest, F.lit(""))), r"[\s\p{Cntrl}]", "%20")


def page_name(page_id: int | None) -> str:
    """The URN of a page; pages without an id share ``urn:page:none``."""
    return f"urn:page:{'none' if page_id is None else page_id}"


def page_number(name: str) -> int | None:
    """The page id in a URN in angle brackets."""
    number = name.strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = END.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8",
                     b"Content-Length: %d" % len(payload), b"", b""])
    body = http + payload if refers_to is None else http
    target = "%20".join(url.split()) if url else page_name(page_id)
    head = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit"),
            f"WARC-Record-ID: <{page_name(page_id)}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{page_name(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"Content-Length: {len(body)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + body + END + END, COMPRESSION, mtime=0)


def parse(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(member).partition(END + END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END + END)
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write all pages below ``folder`` and return ``key, page_id, file, offset, size``, a row per record.

    A null html is an empty payload.  Payloads shorter than ``least_bytes``
    are never revisited.  Repeated rows each get a record, and pages without
    an id always hold their payload.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    # Only ids and digests are grouped, by slots, so that pages which share one payload don't meet in one task.
    known = rows.where(F.octet_length("html") >= least_bytes).select(
        "page_id", "digest", F.pmod(F.xxhash64("page_id"), F.lit(SLOTS)).alias("slot"))
    first = (known.groupBy("digest", "slot").agg(F.max("page_id").alias("most"), F.min("page_id").alias("least"))
             .groupBy("digest").agg(F.max("most").alias("refers_to"), F.min("least").alias("least"),
                                    F.collect_list("slot").alias("slots"))
             .where("least < refers_to").select("digest", "refers_to", F.explode("slots").alias("slot")))
    revisits = known.join(first, ["digest", "slot"]).where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, out = f"archives/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            places = []
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                member = record(page_id, url, html.encode(), refers_to, date)
                out.write(member)
                places.append((at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("page_id"), pa.array([name] * len(places), pa.string()),
                 *(pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))], ["key", "page_id", "file", "offset", "size"])
        if out:
            out.close()

    joined = rows.join(revisits, ["page_id", "digest"], "left").select(
        capture_key(F.col("url")).alias("key"), "page_id", "url", "html", "refers_to")
    path = f"{folder}/captures"
    joined.mapInArrow(run, "key string, page_id bigint, file string, offset bigint, size bigint").write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def index_order(key: str, page_id: int | None) -> tuple[bytes, bool, int]:
    """Where Spark sorts a capture: keys compare by their bytes, and null pages come first."""
    return key.encode(), page_id is not None, page_id or 0


def index_line(values: tuple) -> str:
    """Values between tabs; null is empty."""
    return "\t".join("" if x is None else str(x) for x in values)


def index_entry(line: str) -> tuple[tuple[bytes, bool, int], list[str]]:
    """A line's place in the order and its other values."""
    key, page_id, *rest = line.split("\t")
    return index_order(key, int(page_id) if page_id else None), rest


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort captures by key and page into index files of compressed blocks, each with a sparse directory."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/index")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, waiting, directory = f"index/{uuid.uuid4().hex}", 0, [], []

        def block(lines: list[tuple]) -> bytes:
            nonlocal at
            data = gzip.compress("\n".join(map(index_line, lines)).encode(), COMPRESSION, mtime=0)
            directory.append((lines[0][0], lines[0][1], at, len(data)))
            at += len(data)
            return data

        out = None
        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            while len(waiting) >= BLOCK_LINES:
                out = out or store.open_output_stream(f"{root}/{name}.gz", compression=None)
                out.write(block(waiting[:BLOCK_LINES]))
                del waiting[:BLOCK_LINES]
        if waiting:
            out = out or store.open_output_stream(f"{root}/{name}.gz", compression=None)
            out.write(block(waiting))
        if out:
            out.close()
            with store.open_output_stream(f"{root}/{name}.directory") as f:
                f.write("\n".join(map(index_line, directory)).encode())
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "page_id": directory[0][1], "name": name}], pa.schema(
                {"key": pa.string(), "page_id": pa.int64(), "name": pa.string()}))

    (captures.select("key", "page_id", "file", "offset", "size").repartitionByRange("key", "page_id")
     .sortWithinPartitions("key", "page_id").mapInArrow(run, "key string, page_id bigint, name string")
     .write.parquet(f"{folder}/index_files"))


class CaptureIndex:
    """Finds captures in the two-level index; the last directory and block stay in memory."""

    def __init__(self, folder: str, files: list[tuple[str, int | None, str]]):
        """``files``: first key, first page and name of each index file, in order."""
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.files = files
        self.name = self.at = None

    def read_block(self, number: int) -> dict[tuple, list[list[str]]]:
        if self.at != number:
            _, (at, size) = self.directory[number]
            with self.store.open_input_file(f"{self.root}/{self.name}.gz") as f:
                lines = gzip.decompress(f.read_at(int(size), int(at))).decode().split("\n")
            self.block, self.at = {}, number
            for place, capture in map(index_entry, lines):
                self.block.setdefault(place, []).append(capture)
        return self.block

    def find(self, key: str, page_id: int | None) -> Iterator[tuple[str, int, int]]:
        """File, offset and size of the records for a key and page."""
        wanted = index_order(key, page_id)
        i = bisect_right(self.files, wanted, key=lambda x: index_order(*x[:2])) - 1
        if i < 0:
            return
        if self.name != self.files[i][2]:
            self.name, self.at = self.files[i][2], None
            with self.store.open_input_stream(f"{self.root}/{self.name}.directory") as f:
                self.directory = [index_entry(x) for x in f.read().decode().split("\n")]
        # Captures of one page can begin in the block before those that start with it, and fill several.
        first = max(0, bisect_left(self.directory, wanted, key=lambda x: x[0]) - 1)
        for j in range(first, bisect_right(self.directory, wanted, key=lambda x: x[0])):
            for file, at, size in self.read_block(j).get(wanted, []):
                yield file, int(at), int(size)


def reading_tasks(spark: SparkSession, folder: str) -> int:
    """Tasks that share the archives in ``folder``: by their bytes, and at least one for each core."""
    stored = spark.read.parquet(f"{folder}/captures").agg(F.sum("size")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))


def find_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """``page_id, file, offset, size`` of the records for each distinct ``key, page_id``."""
    files = sorted((tuple(r) for r in wanted.sparkSession.read.parquet(f"{folder}/index_files").select(
        "key", "page_id", "name").collect()), key=lambda x: index_order(*x[:2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, files)
        for batch in batches:
            found = [(p, *place) for k, p in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist())
                     for place in index.find(k, p)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate(
                (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["page_id", "file", "offset", "size"])

    tasks = reading_tasks(wanted.sparkSession, folder)
    return wanted.select("key", "page_id").distinct().repartitionByRange(tasks, "key", "page_id").sortWithinPartitions(
        "key", "page_id").mapInArrow(run, "page_id bigint, file string, offset bigint, size bigint")


def read_records(places: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read records by range: ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``.

    The payload of a revisit is null; its size and digest are those of the payload that it revisits.
    Without ``payloads`` all records are still read and checked, but that column is null.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], t) for i, t in enumerate(
            (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for wanted, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size"))):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{root}/{wanted}")
                fields, http, payload = parse(file.read_at(size, at))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                revisit = fields["WARC-Type"] == "revisit"
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{name} is damaged at {at}")
                kept = payload if payloads and not revisit else None
                if rows and held + len(kept or b"") > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
                held += len(kept or b"")
                rows.append((page_number(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, fields["WARC-Type"],
                             page_number(fields["WARC-Refers-To"]) if revisit else None, kept))
            yield batch_of(rows)

    # The places are few bytes for much to read, so Spark would merge the partitions if their number weren't given.
    tasks = reading_tasks(places.sparkSession, folder)
    return places.repartition(tasks, "file", F.floor(F.col("offset") / STRETCH_BYTES)).sortWithinPartitions("file", "offset").mapInArrow(
        run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")


def archive_pages(pages: DataFrame, folder: str, date: str, payloads: bool = True) -> DataFrame:
    """Write pages as WARC archives with an index, look every page up and read its record back."""
    write_index(write_archives(pages, folder, date), folder)
    wanted = pages.select(capture_key(F.col("url")).alias("key"), "page_id")
    return read_records(find_captures(wanted, folder), folder, payloads)
