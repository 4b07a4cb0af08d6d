"""Web archives (WARC) with dictionary compression.

Every archive begins with a skippable frame that holds a Zstandard dictionary,
built from the archive's own first records. Each record after it is a
compressed frame of its own, so one record can be read without the others, and
short records still compress well. A payload is stored once: further pages with
the same payload become revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.common import settle, whole_text

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000
"""The dictionary is built from records up to this size in all."""
ARCHIVE_BYTES = 64_000_000
"""An archive is closed once its records reach this size before compression."""
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                  ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("refers_to", pa.int64())])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/")
                                  and not folder.startswith("file://") else folder)


def warc_record(page: dict, written: str) -> bytes:
    """One response or revisit record; the numbers that WARC has no field for go into fields of our own."""
    payload = page["html"].encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + payload
    url = None if page["url"] is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])
    fields = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": written,
        "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Profile": SAME_PAYLOAD if page["record_type"] == "revisit" else None,
        "Page-ID": page["page_id"], "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or where there are too few records to train on, the records themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def pack(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to archives under fresh names; gives each archive's path and record count."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    record = next(records, None)
    while record is not None:
        first, size = [], 0
        while record is not None and size < SAMPLE_BYTES:
            first.append(record)
            size += len(record)
            record = next(records, None)
        dictionary = build_dictionary(first)
        raw = dictionary.as_bytes()
        compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
        name, count = f"{uuid.uuid4().hex}.warc.zst", len(first)
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            for early in first:
                out.write(compress(early))
            while record is not None and size < ARCHIVE_BYTES:
                out.write(compress(record))
                size, count = size + len(record), count + 1
                record = next(records, None)
        yield f"{folder}/{name}", count


def unpack(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and HTTP body of each record of an archive, read as a stream."""
    system, place = open_folder(path)
    with system.open_input_stream(place) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(source.read(size))
        plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
            source, read_across_frames=True), 1 << 20)
        while plain.readline():
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(plain.readline, b"\r\n"))
            http, _, body = plain.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            fields["Payload-Length"] = http.rpartition(b": ")[2].decode()
            plain.read(4)
            yield fields, body


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per page to archives in ``folder``, which all executors can reach.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    written. Of pages with equal payloads of at least ``least_bytes``, the one
    with the smallest id is stored as a response, and if its row is repeated,
    once; null ids come last. A null payload counts as empty, a null url is
    left out. Returns ``path`` and ``records`` of the archives, one row each.
    Names are never reused, so only listed archives count: a task that is run
    again may leave another copy of its archive.
    """
    # Who refers to whom is worked out on ids and digests alone, so the payloads are shuffled only once.
    digest = F.sha1(whole_text("html").cast("binary")).alias("digest")
    row_key = F.concat_ws(":", F.col("page_id").cast("string"), "digest").alias("row_key")
    known = pages.select("page_id", digest).distinct()
    # Written out, the first ids leave adaptive execution free to split a payload that very many pages share.
    firsts = settle(known.groupBy("digest").agg(F.min("page_id").alias("first_id")))
    origins = known.join(firsts, "digest").select(row_key, "first_id")
    sent = pages.select("page_id", "url", whole_text("html").alias("html"), digest).select("*", row_key)
    again = F.row_number().over(Window.partitionBy("row_key").orderBy("url")) > 1
    revisit = ((F.octet_length("html") >= least_bytes)
               & (F.col("again") | ~F.col("page_id").eqNullSafe(F.col("first_id"))))
    records = (sent.join(origins, "row_key").withColumn("again", again)
               .select("page_id", "url", "digest", F.octet_length("html").cast("long").alias("payload_bytes"),
                       F.when(revisit, "").otherwise(F.col("html")).alias("html"),
                       F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                       F.when(revisit, F.col("first_id")).alias("refers_to")))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 100)
                for row in batch.slice(start, 100).to_pylist())
        base32 = lambda digest: base64.b32encode(bytes.fromhex(digest)).decode()
        for path, count in pack((warc_record(r | {"payload_digest": base32(r["digest"])}, written) for r in rows),
                                folder):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return settle(records.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in the archives that ``path`` lists: type, payload, its size and digest, and what it refers to.

    Sizes and digests of responses are taken from the payload as read; those of
    revisits, which hold none, from the record.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda value: None if value is None else int(value)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, size = [], 0
            for fields, body in unpack(path):
                stored = fields["WARC-Type"] == "response"
                rows.append({
                    "page_id": number(fields.get("Page-ID")), "url": fields.get("WARC-Target-URI"),
                    "record_type": fields["WARC-Type"], "payload": body if stored else None,
                    "payload_bytes": len(body) if stored else int(fields["Payload-Length"]),
                    "payload_digest": base64.b32encode(hashlib.sha1(body).digest()).decode() if stored
                    else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "refers_to": number(fields.get("Refers-To-Page-ID"))})
                size += len(body)
                if size > 4_000_000 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema=PAGE)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=PAGE)

    return archives.select("path").mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to long")
