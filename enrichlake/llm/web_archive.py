"""Web pages as WARC records inside ZIP packages, and a reader that never unpacks them.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, in which every record is a gzip
member of its own, and ``indexes/index.jsonl`` with the offset and length of each record. The reader finds both
through the package's central directory, in plain or ZIP64 form, and reads records by byte ranges.

A page whose payload already belongs to a page with a smaller id is written as a ``revisit`` record, which
refers to that page and carries the payload's length and digest but not the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, new_output_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
NO_ID = "none"
RANGE = 4 << 20
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{NO_ID if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    value = name[len("<urn:page:") : -1] if name else NO_ID
    return None if value == NO_ID else int(value)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` (a record name)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (b"" if refers_to else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", url))
    if refers_to:
        head += [f"WARC-Refers-To: {refers_to}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Columns of ``RECORDS`` from one WARC record; the digest of a stored payload is checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": page_of(fields.get("WARC-Refers-To")), "payload": payload if kind == "response" else None,
            "payload_bytes": length, "payload_digest": digest}


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """(first byte, length) of every stored member, from the central directory of a ZIP file."""
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20)).startswith(b"PK\6\7"):
        (at,) = struct.unpack("<8xQ4x", found)
        count, length, start = struct.unpack("<32xQQQ", read(at, 56))
    directory, out, i = read(start, length), {}, 0
    for _ in range(count):
        method, packed, whole, n, extra, comment, local = struct.unpack("<10xH8xIIHHH8xI", directory[i : i + 46])
        name = directory[i + 46 : i + 46 + n].decode()
        more, wide = directory[i + 46 + n : i + 46 + n + extra], []
        while len(more) >= 4:
            tag, m = struct.unpack("<HH", more[:4])
            if tag == 1:  # 64-bit values, only for fields that are full
                wide = list(struct.unpack(f"<{m // 8}Q", more[4 : 4 + m // 8 * 8]))
            more = more[4 + m :]
        whole, packed, local = (wide.pop(0) if v == 0xFFFFFFFF and wide else v for v in (whole, packed, local))
        if method == zipfile.ZIP_STORED:
            a, b = struct.unpack("<26xHH", read(local, 30))
            out[name] = (local + 30 + a + b, packed)
        i += 46 + n + extra + comment
    return out


def read_package(file, size: int) -> Iterator[dict]:
    """Every record of a package, read by ranges of a few megabytes at the offsets its index gives."""
    found = members(file, size)
    data, (index_at, index_size) = found[DATA][0], found[INDEX]
    file.seek(index_at)
    places = [json.loads(line) for line in file.read(index_size).splitlines()]
    i = 0
    while i < len(places):
        first, j = places[i]["offset"], i + 1
        while j < len(places) and places[j]["offset"] + places[j]["length"] - first <= RANGE:
            j += 1
        file.seek(data + first)
        chunk = file.read(places[j - 1]["offset"] + places[j - 1]["length"] - first)
        for p in places[i:j]:
            yield parse_record(gzip.decompress(chunk[p["offset"] - first : p["offset"] - first + p["length"]]))
        i = j


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all ``pages`` (page_id, url, html) as packages in the shared folder; return their paths and sizes.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the smallest id is the response. A null
    html is an empty payload. Repeated rows of that page revisit it; a null id is taken only if no other is there.
    """
    folder = new_output_folder(pages.sparkSession, "web-archive")
    payload = F.coalesce(F.col("html"), F.lit(""))
    prints = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n"))
    first = prints.where(F.col("n") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = (prints.join(first, "digest").select("page_id", "digest", "first").distinct()
              .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first", F.lit(True).alias("copied")))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    rows = rows.join(copies, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    rows = rows.select("page_id", "url", "html", "digest", "first", "copied").sortWithinPartitions("page_id", "digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, places, before = f"{base}/{uuid.uuid4().hex}.zip", [], None
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as member:
                at = 0
                for batch in batches:
                    for row in batch.to_pylist():
                        same = (row["page_id"], row["digest"])
                        to = None
                        if row["copied"] and (row["first"] != row["page_id"] or same == before):
                            to = record_name(row["first"])
                        before = same
                        record = gzip.compress(warc_record(row["page_id"], row["url"], row["html"].encode(), to, date), 5)
                        member.write(record)
                        places.append({"page_id": row["page_id"], "offset": at, "length": len(record)})
                        at += len(record)
            package.writestr(INDEX, "".join(json.dumps(p) + "\n" for p in places))
        if places:
            yield pa.RecordBatch.from_pylist([{"path": path, "records": len(places)}])

    return materialize(rows.mapInArrow(write, "path string, records bigint")).withColumn("folder", F.lit(folder))


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of ``packages`` (path, folder), one task per partition of that table."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for package in (row for batch in batches for row in batch.to_pylist()):
            store, _ = fs.FileSystem.from_uri(package["folder"])
            with store.open_input_file(package["path"]) as file:
                rows = []
                for record in read_package(file, file.size()):
                    rows.append(record)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.select("path", "folder").mapInArrow(read, RECORDS)
