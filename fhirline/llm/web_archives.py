"""WARC records in ZIP packages, read in place.

A package holds its members uncompressed: `archive/data.warc.gz`, one gzip member per record, and
`indexes/index.jsonl` with each record's position in it. The reader finds the members through the
ZIP directories, with their 64-bit forms, and then fetches single records by byte range; nothing
is extracted, and the records of one large package are read by many tasks.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm.shared import new_folder, saved
from fhirline.session import ship_package
from fhirline.sources.remote import open_store
from fhirline.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads of fewer bytes are stored each time they occur.
LEAST_REVISIT_BYTES = 1000
#: Records that lie this close together are fetched in one read.
READ_BYTES = 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"


def with_revisits(pages: DataFrame, id_column: str, payload_column: str,
                  least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """`pages` with `refers_to`: the largest id with the same payload, or null for that row itself.

    Payloads shorter than `least_bytes` never refer to another. Rows that repeat both id and payload
    all count as the stored one.
    """
    digest = F.sha1(F.coalesce(F.col(payload_column), F.lit("")))
    large = F.octet_length(payload_column) >= least_bytes
    groups = saved(pages.where(large).select(digest.alias("_digest"), F.col(id_column).alias("_id"))
                   .groupBy("_digest").agg(F.max("_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "payloads")
    return pages.withColumn("_digest", digest).join(groups, "_digest", "left").withColumn(
        "refers_to", F.when(~F.col("_kept").eqNullSafe(F.col(id_column)), F.col("_kept"))).drop("_digest", "_kept")


class _Stream:
    """What zipfile needs of a file that can only be appended to."""

    def __init__(self, stream):
        self.stream, self.at = stream, 0

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        self.at += len(data)
        return len(data)

    def tell(self) -> int:
        return self.at

    def flush(self) -> None:
        self.stream.flush()


def warc_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record with an HTTP response; a revisit carries the HTTP headers only."""
    import hashlib

    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        fields.append(("WARC-Target-URI", uri.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    else:
        block += payload
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
               ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[str, str, str | None, str | None, str | None, bytes]:
    """(id, type, target URI, id it refers to, bare hex payload digest, payload) of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode().split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    block = rest[:int(fields["content-length"])]
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(digest).hex() if method == "sha1" else None
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    refers = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
            refers and refers.strip("<>"), digest, payload)


def write_archives(pages: DataFrame, folder: str, id_column: str, uri_column: str, payload_column: str,
                   date: str | None = None) -> DataFrame:
    """Write each partition's rows as one package; returns (path, records) per package.

    Expects the column `refers_to` of `with_revisits`. A null payload is empty, a null URI is left out,
    and a null id gives the record an id without a number. An empty table gives no packages.
    """
    ship_package(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = pages.select(name(id_column).alias("id"), F.col(uri_column).alias("uri"),
                        F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        if (first := next(records, None)) is None:
            return
        path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        store, inner = open_store(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        with store.open_output_stream(inner, compression=None) as out, \
                zipfile.ZipFile(_Stream(out), "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as member:
                record = first
                while record is not None:
                    page, uri, refers_to, payload = record
                    gzip = zlib.compressobj(3, zlib.DEFLATED, 31)
                    body = gzip.compress(warc_record(page, uri, payload, refers_to, date)) + gzip.flush()
                    member.write(body)
                    index.append(json.dumps({"id": page, "offset": at, "length": len(body)}))
                    at += len(body)
                    record = next(records, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["path", "records"])

    # The list of packages is written at once: a task that runs again leaves a file that no list names.
    return saved(rows.mapInArrow(write, "path string, records long"), "archive-list")


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """(position of the first byte, bytes) of each stored member of a ZIP file with random access.

    Compressed members are left out. Members beyond 4 GB or 65,535 in number use the ZIP64 fields.
    """
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    directory_size, directory_at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        end64_at, = struct.unpack_from("<Q", tail, end - 12)
        directory_size, directory_at = struct.unpack_from("<QQ", read(end64_at, 56), 40)
    directory, at, members = read(directory_at, directory_size), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, unpacked, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra_at = at + 46 + name_size
        at = extra_at + extra_size + comment_size
        while extra_at + 4 <= at - comment_size:
            kind, length = struct.unpack_from("<HH", directory, extra_at)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, extra_at + 4))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header_at = next(wide) if header_at == 0xFFFFFFFF else header_at
            extra_at += 4 + length
        if method == 0:
            name_size, extra_size = struct.unpack("<HH", read(header_at + 26, 4))
            members[name] = (header_at + 30 + name_size + extra_size, packed)
    return members


def _open(path: str):
    store, inner = open_store(path)
    return store.open_input_file(inner)


def locate_records(packages: DataFrame) -> DataFrame:
    """(path, at, length) of every record, from the packages' own indexes."""
    ship_package(packages.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    members = zip_members(file, file.size())
                    start, length = members[INDEX]
                    file.seek(start)
                    entries = [json.loads(line) for line in file.read(length).splitlines()]
                    first, _ = members[DATA]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(entries)), pa.array([first + e["offset"] for e in entries]),
                     pa.array([e["length"] for e in entries])], ["path", "at", "length"])

    return packages.select("path").repartition(max(1, packages.count()), "path").mapInArrow(locate, "path string, at long, length long")


def read_records(places: DataFrame, tasks: int) -> DataFrame:
    """The WARC records at the given places, read by `tasks` tasks: RECORD_SCHEMA.

    Revisits have an empty payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.string()) for f in RECORD_SCHEMA.split(", ")])
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            i = 0
            while i < len(places):
                path, begin, length = places[i]
                end, j = begin + length, i + 1
                while j < len(places) and places[j][0] == path and end <= places[j][1] and places[j][1] + places[j][2] <= begin + READ_BYTES:
                    end, j = places[j][1] + places[j][2], j + 1
                with _open(path) as file:
                    file.seek(begin)
                    body = memoryview(file.read(end - begin))
                parsed = [parse_record(zlib.decompress(body[at - begin:at - begin + size], 31)) for _, at, size in places[i:j]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*parsed), schema)], schema=schema)
                i = j

    return places.repartitionByRange(tasks, "path", "at").sortWithinPartitions("path", "at").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page once per distinct payload, and describe each page from the archives."""
    pages = with_revisits(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id", "html")
    packages = write_archives(pages, new_folder(spark, "archives"), "page_id", "url", "html")
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    records = saved(read_records(locate_records(packages), max(1, packages.count())).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")), "records")
    stored = records.where("record_type = 'response'")
    sizes = stored.groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max_by("payload_digest", "payload_bytes").alias("payload_digest"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(sizes, "refers_to")
    return stored.unionByName(revisits)
