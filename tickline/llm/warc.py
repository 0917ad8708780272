"""A Spark data source for WARC archives.

``spark.read.format("warc").load(folder)`` gives one row per record. Every record is its own
gzip member whose header carries the member's length, so the reader can inflate a record's
headers, judge the pushed filters on them, and step over the payload without inflating it.
Files without these lengths are read too, only more slowly. One file is one partition.

``df.write.format("warc").mode("append").save(folder)`` writes ``response`` rows with their
payload, and ``revisit`` rows as a reference to an earlier record with the same payload.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from tickline.llm.common import BATCH_BYTES, file_system, prepare_workers

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns that a record's headers decide.
HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
#: The smallest payload that a revisit record may stand for.
MIN_REVISIT_BYTES = 100
_GZIP = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"  # deflate, with an extra field, no time
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(data: bytes) -> bytes:
    """``data`` as a gzip member; its extra field ``sl`` holds the packed and unpacked lengths."""
    pack = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = pack.compress(data) + pack.flush()
    total = len(_GZIP) + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, total & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return b"".join((_GZIP, struct.pack("<H", len(extra)), extra, body,
                     struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)))


def _clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.splitlines())


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record; a null payload is an empty one."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
            f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha256:{row['payload_digest']}", f"Content-Length: {len(block)}"]
    if row["target_uri"]:
        head.append(f"WARC-Target-URI: {_clean(row['target_uri'])}")
    if revisit:
        head += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    """``warc``: reads all archives of a folder; appends new ones."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("the warc source only appends")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


@dataclass
class Written(WriterCommitMessage):
    file: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file under a temporary name; the commit renames those that count."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, root = file_system(self.path)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}.open", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    out.write(_member(record_bytes(row, self.date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = file_system(self.path)
        for m in messages:
            if m is not None:
                store.move(f"{root}/{m.file}.open", f"{root}/{m.file}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = file_system(self.path)
        for m in messages:
            if m is not None:
                store.delete_file(f"{root}/{m.file}.open")


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Plans one partition per archive and takes equality filters on header columns."""

    def __init__(self, path: str):
        self.path = path
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADER_COLUMNS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, root = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return [Archive(x.path) for x in found if x.path.endswith(".warc.gz")] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else
                             pa.binary() if c == "payload" else pa.string()) for c in names])
        rows: list[dict] = []
        size = 0
        if partition.path:
            store, _ = file_system(self.path)
            with store.open_input_file(partition.path) as file:
                for row in records(file, self.wanted):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(file: pa.NativeFile, wanted: dict[str, set]) -> Iterator[dict]:
    """The records of an archive whose header columns have the wanted values."""
    at, end = 0, file.size()
    while at < end:
        start = file.read_at(min(4096, end - at), at)
        inflate = zlib.decompressobj(31)
        text = inflate.decompress(start, 2048)
        read = len(start)
        while b"\r\n\r\n" not in text and not inflate.eof:
            more = inflate.unconsumed_tail
            if not more:
                more = file.read_at(min(65536, end - at - read), at + read)
                read += len(more)
                if not more:
                    raise ValueError(f"an archive ends inside a record at byte {at}")
            text += inflate.decompress(more, 4096)
        head, _, rest = text.partition(b"\r\n\r\n")
        warc = _headers(head)
        row = {"record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": warc.get("warc-type"),
               "target_uri": warc.get("warc-target-uri"),
               "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
               "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha256:") or None}
        length = struct.unpack_from("<I", start, 16)[0] if start[3] & 4 and start[12:14] == b"sl" else 0
        keep = all(row[c] in values for c, values in wanted.items())
        if keep or not length:
            parts = [rest]
            while not inflate.eof:
                more = inflate.unconsumed_tail
                if not more:
                    left = (length - read) if length else 1 << 16
                    more = file.read_at(min(left, end - at - read), at + read)
                    read += len(more)
                    if not more:
                        raise ValueError(f"an archive ends inside a record at byte {at}")
                parts.append(inflate.decompress(more))
            length = length or read - len(inflate.unused_data)
        if keep:
            block = b"".join(parts)[:int(warc.get("content-length", 0))]
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = row["record_type"] == "revisit"
            row["payload"] = None if revisit else payload
            row["payload_bytes"] = int(_headers(http).get("content-length", 0)) if revisit else len(payload)
            yield row
        at += length


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters pushed to it."""
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(pages: DataFrame, salts: int = 16) -> DataFrame:
    """Add ``record_type`` and ``refers_to`` to rows of ``page_id``, ``payload``, ``payload_digest``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the smallest
    page_id is a response that the others revisit; all other pages, and those without an id, are
    responses. Only digests that occur twice or more are joined back, and their pages are dealt
    over ``salts`` keys, so a payload that a third of the pages share does not meet in one task.
    """
    large = F.length("payload") >= MIN_REVISIT_BYTES
    firsts = pages.filter(large).groupBy("payload_digest") \
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1") \
        .select(F.col("payload_digest").alias("_digest"), "_first",
                F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    salted = pages.withColumn("_deal", F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int"))
    joined = salted.join(firsts, large & (F.col("payload_digest") == F.col("_digest"))
                         & (F.col("_deal") == F.col("_salt")), "left")
    revisit = F.coalesce(F.col("page_id") != F.col("_first"), F.lit(False))
    return joined.select(*(joined[c] for c in pages.columns),
                         F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                         F.when(revisit, F.col("_first")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Append one record per row of ``page_id``, ``url``, ``html`` to the archives in ``folder``.

    The payload is the html in UTF-8, empty for null. The record id is ``urn:page:<page_id>``.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    with_revisits(rows).select(
        page_urn(F.col("page_id")).alias("record_id"), "record_type", F.col("url").alias("target_uri"),
        page_urn(F.col("refers_to")).alias("refers_to"), "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload",
    ).write.format("warc").mode("append").save(folder)


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def page_id_of(urn: Column) -> Column:
    return F.substring_index(urn, ":", -1).try_cast("long")
