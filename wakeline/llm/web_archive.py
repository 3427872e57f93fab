"""Web pages as WARC records in ZIP-packaged archives, written and read in place.

An archive (WACZ layout) is a ZIP file with two members that are stored, not
compressed: ``archive/data.warc.gz``, where every record is a gzip member of its
own, and ``indexes/index.cdxj``, one line for each record with its place. A
reader parses the ZIP directory at the end of the file, finds the index, and
then fetches just the byte ranges of the records; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import saved
from wakeline.session import new_work_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# An archive is closed and a new one begun beyond this many bytes.
ARCHIVE_BYTES = 1 << 30
# Bytes fetched from an archive at once.
RANGE_BYTES = 8 << 20
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           captured: str) -> bytes:
    """One WARC record. A revisit holds the HTTP header of its page but no payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             ).encode() + (b"" if revisit else payload)
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Target-URI": quote(url or "about:blank", safe=";/?:@&=+$,#%[]!'()*~"),
        "WARC-Date": captured,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        header |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (WARC and HTTP, by lower-case name) and payload of a record."""
    header, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    return {k.lower(): v for k, v in fields.items()} | {"payload-length": length}, payload


def write_archives(pages: DataFrame, page_id: str, url: str, html: str,
                   captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page; returns the archives as (path, records).

    Of pages with equal payloads the one with the largest ``page_id`` is stored,
    the others refer to it. A null page is an empty payload, a null address
    becomes ``about:blank``. Archives lie under the shared work folder; one that
    a failed task has left behind is in no returned row. An empty table gives
    no archives.
    """
    folder = new_work_path(pages.sparkSession, "web-archives")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    repeated = (rows.groupBy(F.sha1("html").alias("payload")).agg(F.max("page_id").alias("stored_id"),
                                                                  F.count("*").alias("copies"))
                .where("copies > 1 AND stored_id IS NOT NULL").drop("copies"))
    marked = rows.join(repeated, F.sha1("html") == F.col("payload"), "left").drop("payload")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        pending = (row for batch in batches for row in batch.astype({"stored_id": "Int64", "page_id": "Int64"})
                   .astype(object).where(lambda b: b.notna(), None)
                   [["page_id", "url", "html", "stored_id"]].itertuples(index=False, name=None))
        row = next(pending, None)
        while row:
            name = f"{uuid.uuid4().hex}.wacz"
            lines, at = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row and at < ARCHIVE_BYTES:
                        key, address, text, stored = row
                        packed = gzip.compress(record(key, address, text.encode(), stored,
                                                      stored is not None and stored != key, captured), 6, mtime=0)
                        member.write(packed)
                        lines.append(json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(pending, None)
                archive.writestr(INDEX, "\n".join(lines))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(lines)]})

    return saved(marked.mapInPandas(write, "path string, records long"), "web-archive-list")


@dataclass(frozen=True)
class Member:
    """A stored member of a ZIP file: where its bytes begin and how many there are."""

    start: int
    size: int


def zip_members(file, size: int) -> dict[str, Member]:
    """The stored members of a ZIP or ZIP64 file, from its central directory."""
    tail_size = min(size, 22 + 0xFFFF + 20)
    tail = file.read_at(tail_size, size - tail_size)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<10xHII", tail[end:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        at, = struct.unpack("<8xQ", tail[end - 20:end - 4])
        count, length, start = struct.unpack("<32xQQQ", file.read_at(56, at))
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment, local = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at:at + 46])
        fields = directory[at + 46 + name:at + 46 + name + extra]
        while len(fields) >= 4:
            kind, width = struct.unpack("<HH", fields[:4])
            if kind == 1:  # 64-bit values, only of those that didn't fit
                wide = iter(struct.unpack(f"<{width // 8}Q", fields[4:4 + width // 8 * 8]))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            fields = fields[4 + width:]
        if method == zipfile.ZIP_STORED:
            skip = struct.unpack("<26xHH", file.read_at(30, local))
            members[directory[at + 46:at + 46 + name].decode()] = Member(local + 30 + sum(skip), packed)
        at += 46 + name + extra + comment
    return members


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives whose ``path`` is listed.

    Returns (page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload). Length and digest are those of the full payload; a
    revisit takes them from its header and has a null payload, as has every
    record without ``with_payload``.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = zip_members(file, file.size())
                index = file.read_at(members[INDEX].size, members[INDEX].start).decode()
            ranges: list[tuple[str, int, list[int]]] = []
            for line in filter(None, index.split("\n")):
                place = json.loads(line)
                if not ranges or sum(ranges[-1][2]) >= RANGE_BYTES:
                    ranges.append((path, members[RECORDS].start + place["offset"], []))
                ranges[-1][2].append(place["length"])
            yield pd.DataFrame(ranges, columns=["path", "start", "lengths"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, lengths in zip(batch["path"], batch["start"], batch["lengths"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data = memoryview(file.read_at(int(sum(lengths)), int(start)))
                rows, at = [], 0
                for length in lengths:
                    fields, payload = parse_record(gzip.decompress(data[at:at + length]))
                    at += length
                    stored = fields["warc-type"] == "response"
                    rows.append((
                        _page(fields["warc-record-id"]), fields["warc-target-uri"], int(fields["payload-length"]),
                        digest(payload) if stored else fields["warc-payload-digest"].removeprefix("sha1:"),
                        fields["warc-type"], _page(fields.get("warc-refers-to")),
                        payload.decode() if stored and with_payload else None))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload string")
    ranges = archives.select("path").mapInPandas(locate, "path string, start long, lengths array<long>")
    return ranges.repartition(F.col("path"), F.col("start")).mapInPandas(fetch, schema)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(RECORD_ID.split("{")[0]).rstrip(">")
    return int(number) if number else None
