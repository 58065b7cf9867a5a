"""WARC records in ZIP packages: a writer, and a reader that takes single records from unextracted archives.

A package is a ZIP file of two stored members: ``archive/data.warc.gz``, where every record
is a gzip member of its own, and ``indexes/index.cdx``, which lists where each record lies.
Reading takes the central directory from the end of the file (ZIP64 fields included), then the
index, then only the byte ranges of the records asked for.

Tasks write packages under names of their own, and a package counts once its task has returned
its name; those that failed tasks leave behind are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.session import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
TABLE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
_PAGE = "urn:page:"


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with the payload, or a revisit that refers to the page which holds it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_PAGE}{page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url:
        fields["WARC-Target-URI"] = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of :data:`TABLE` from one record; a revisit has no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(fields[name].strip("<>").removeprefix(_PAGE)) if name in fields else None
    return {"page_id": number("warc-record-id"), "payload_bytes": size, "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload": payload if fields["warc-type"] == "response" else None}


def find_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name to (first byte, length) of the stored members of a ZIP file, from its central directory."""
    begin = max(0, size - 65_557)
    file.seek(begin)
    tail = file.read(size - begin)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    count, length, offset = struct.unpack("<10xHLL", tail[end:end + 20])
    if tail[end - 20:end - 16] == b"PK\6\7" and 0xFFFFFFFF in (offset, length) or count == 0xFFFF:
        file.seek(struct.unpack("<8xQ", tail[end - 20:end - 4])[0])
        count, length, offset = struct.unpack("<32xQQQ", file.read(56))
    file.seek(offset)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, names, extras, notes, local = struct.unpack("<4x6xH8xLLHHH8xL", directory[at:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, long = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the fields that overflowed, in this order
                values = iter(struct.unpack(f"<{long // 8}Q", extra[4:4 + long // 8 * 8]))
                full, packed, local = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, local))
            extra = extra[4 + long:]
        if method == zipfile.ZIP_STORED:
            file.seek(local)
            members[name] = (local + 30 + sum(struct.unpack("<26xHH", file.read(30))), packed)
        at += 46 + names + extras + notes
    return members


def read_package(file: BinaryIO, size: int) -> Iterator[dict]:
    """All records of one package, each read by its byte range."""
    members = find_members(file, size)
    (archive, _), (index, length) = members[ARCHIVE], members[INDEX]
    file.seek(index)
    for line in io.BytesIO(file.read(length)):
        place = json.loads(line)
        file.seek(archive + place["offset"])
        yield parse_record(gzip.decompress(file.read(place["length"])))


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into packages under ``folder`` (shared storage) and return their paths.

    Ids are unique integers. Among pages of equal payload, of at least ``least_revisit_bytes`` bytes, the smallest id gets the
    response and the others revisit it. A null payload counts as empty; a null URL is left out.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = materialize(rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")), "digests")
    copied = digests.where(F.col("size") >= least_revisit_bytes).groupBy("digest", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(copied, ["digest", "size"]).where("id > first").select("id", F.col("first").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        records = (row for batch in batches for i in range(0, len(batch), 256) for row in batch.slice(i, 256).to_pylist())
        row = next(records, None)
        while row is not None:
            path, at, index = f"{root}/{uuid.uuid4().hex}.zip", 0, []
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        data = gzip.compress(make_record(row["id"], row["url"], row["payload"], row["refers_to"], date), 5, mtime=0)
                        archive.write(data)
                        index.append(json.dumps({"page": row["id"], "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(records, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.record_batch({"name": [path.rsplit("/", 1)[1]], "records": [len(index)]})

    return materialize(rows.join(revisits, "id", "left").mapInArrow(write, "name string, records long"), "packages")


def read_packages(spark: SparkSession, names: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the packages listed in ``names`` (column name), with the columns of :data:`TABLE`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (x.as_py() for batch in batches for x in batch["name"]):
            path, waiting, held = f"{root}/{name}", [], 0
            with store.open_input_file(path) as file:
                for record in read_package(file, file.size()):
                    held += len(record["payload"] or b"") + 200
                    waiting.append(record if with_payload else record | {"payload": None})
                    if held > 4 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(waiting, schema)
                        waiting, held = [], 0
            yield pa.RecordBatch.from_pylist(waiting, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in TABLE.split(", "))])
    tasks = max(1, min(names.count(), 10_000))
    return names.select("name").repartition(tasks, "name").mapInArrow(read, TABLE)
