"""WARC archives compressed with a shared Zstandard dictionary.

An archive starts with its dictionary in a skippable frame; every record that follows is a frame
of its own, so that readers can start at any record. Small records compress well, as the
dictionary, built from records of the same kind, already has what they share.

Spark's text writer stores and commits the files, on whatever store it can reach. Between two
frames it puts its line separator, which here is an empty skippable frame.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows
from tickerlake.llm.sampling import labelled_sample
from tickerlake.session import load, new_workspace

DICTIONARY_BYTES = 64 << 10
#: Records the dictionary is built from, about. They are cut into pieces, of which at most four times as many are used.
SAMPLE = 1000
PIECE_BYTES = 16 << 10
READ_BYTES = 8 << 10
#: Payload bytes after which a batch of records that were read is passed on.
BATCH_BYTES = 1 << 20
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT = 1000
DICTIONARY_FRAME = 0x184D2A5D
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def write_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload that another one has."""
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "Content-Type: text/html",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}", f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def read_archive(data: bytes) -> Iterator[bytes]:
    """Records of an archive: skippable frames are passed over but for the dictionary."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME and size:
                reader = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(data[at + 8:at + 8 + size]))
            at += 8 + size
            continue
        # What follows a frame in the bytes given is copied each time, so these are few.
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(view[at:at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(data)) - len(frame.unused_data)
        yield b"".join(parts)


def find_revisits(pages: DataFrame) -> DataFrame:
    """``(revisit, revisit_digest, refers_to)``: pages whose payload the page with the largest id has too."""
    long = pages.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", F.sha1("html").alias("digest"))
    held = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return long.join(held.where("copies > 1"), "digest").where("page_id < refers_to").select(
        F.col("page_id").alias("revisit"), F.col("digest").alias("revisit_digest"), "refers_to").distinct()


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of response records; empty if they are too few or too short."""
    sample = labelled_sample(pages.where(F.octet_length("html") > 0), SAMPLE)

    def pieces(batches):
        for b in batches:
            for row in zip(*(b[c] for c in ("page_id", "url", "html", "digest"))):
                record = write_record(*row, None)
                yield [[record[at:at + PIECE_BYTES] for at in range(0, len(record), PIECE_BYTES)]]

    records = sample.select("page_id", "url", F.col("html").cast("binary").alias("html"), F.sha1("html").alias("digest"))
    parts = [bytes(r[0]) for r in map_rows(records, pieces, "piece binary").limit(4 * SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, parts)) // 8), parts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html; a null html is empty) to
    archives in the folder ``path``, one for each partition."""
    dictionary = pages.sparkSession.sparkContext.broadcast(build_dictionary(pages))
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.cast("binary").alias("html"), F.sha1(html).alias("digest")).join(
        find_revisits(pages), F.expr("page_id = revisit and digest = revisit_digest"), "left")
    rows = rows.select("page_id", "url", "html", "digest", "refers_to")

    def frames(batches):
        data = dictionary.value
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        started = False
        for b in batches:
            if not started:
                yield [[struct.pack("<II", DICTIONARY_FRAME, len(data)) + data]]
                started = True
            yield [[writer.compress(write_record(*row)) for row in
                    zip(*(b[c] for c in ("page_id", "url", "html", "digest", "refers_to")))]]

    written = map_rows(rows, frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    written.write.option("lineSep", _SEPARATOR.decode("ascii")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)`` of all records.

    The digest and length of a response are taken from its payload, those of a revisit from its header.
    """
    def read(batches):
        rows, held = [], 0
        for row in records(batches):
            rows.append(row)
            held += len(row[-1]) + 100
            if held >= BATCH_BYTES:
                yield list(map(list, zip(*rows)))
                rows, held = [], 0
        if rows:
            yield list(map(list, zip(*rows)))

    def records(batches):
        for b in batches:
            for data in b["content"]:
                for record in read_archive(data):
                    fields, payload = read_record(record)
                    revisit = fields["WARC-Type"] == "revisit"
                    digest = b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest()
                    number = fields["WARC-Record-ID"][10:-1]
                    yield (None if number == "None" else int(number), fields["WARC-Target-URI"],
                           int(fields["X-Payload-Length"]) if revisit else len(payload), digest, fields["WARC-Type"],
                           int(fields["WARC-Refers-To"][10:-1]) if revisit else None, payload)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return map_rows(files, read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long, payload binary")


def run_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read these back and list their records."""
    path = f"{new_workspace(spark, 'archives')}/warc"
    write_archives(load(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")
