"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table at the end of each
bundle lists the frames, and the returned index maps every record to its frame and to its offset
within it, so one record costs one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm.storage import stored
from aeflow.session import checkpoint_dir
from aeflow.sources.tables import read_table

#: Bytes of records in a frame, and of frames in a bundle (a larger record has a frame of its own).
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Equal payloads from this size on are stored once.
LEAST_REVISIT = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The seekable format: a skippable frame (its magic and size) with sizes of all frames, their number, flags, and the table's magic.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(page_id: int, url: str | None, date: str, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """One archive file: frames, then the seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.path)
        self.file, self.frames, self.size = system.open_output_stream(path, compression=None), [], 0
        self.held, self.held_bytes, self.index = [], 0, []

    def add(self, page_id: int, record: bytes) -> None:
        self.index.append((page_id, self.path, self.size, self.held_bytes))
        self.held.append(record)
        self.held_bytes += len(record)
        if self.held_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.file.write(frame)
            self.frames.append((len(frame), self.held_bytes))
            self.size, self.held, self.held_bytes = self.size + len(frame), [], 0

    def close(self) -> list[tuple]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()
        return self.index


_INDEX = pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("frame_at", pa.int64()), ("record_at", pa.int64())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(schema), schema.types)], schema=schema)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) into bundles under ``folder``.

    Returns the index: page_id, archive, frame_at (offset of the frame in the archive) and record_at
    (offset in the decompressed frame). Of equal payloads of 100 bytes or more, the one with the
    smallest page_id is a response and the others revisit it. A null html is an empty payload; a null
    url is replaced by the record's own name. ``folder`` must be one that every executor can reach. A
    task that fails may leave an archive behind that the index does not name."""
    payload = F.coalesce("html", F.lit(""))
    facts = stored(pages.select("page_id", F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("digest")), "payloads")
    first = facts.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when((F.col("size") >= LEAST_REVISIT) & (F.col("first") != F.col("page_id")), F.col("first"))
    facts = facts.join(first, "digest", "left").select("page_id", "size", "digest", refers_to.alias("refers_to"))

    def run(batches):
        bundle = None
        for batch in batches:
            for row in range(len(batch)):
                page_id, url, html, size, digest, refers = (batch[c][row].as_py() for c in ("page_id", "url", "html", "size", "digest", "refers_to"))
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id, _record(page_id, url, date, (html or "").encode(), digest, size, refers))
                if bundle.size >= BUNDLE_BYTES:
                    yield _table(bundle.close(), _INDEX)
                    bundle = None
        if bundle:
            yield _table(bundle.close(), _INDEX)

    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    records = pages.select("page_id", "url", "html").join(facts.hint("shuffle_hash"), "page_id")
    return stored(records.mapInArrow(run, "page_id long, archive string, frame_at long, record_at long"), "archive-index")


def frame_sizes(archive: str) -> list[tuple[int, int]]:
    """(offset, compressed size) of every frame of an archive, from its seek table."""
    system, path = _open(archive)
    with system.open_input_file(path) as file:
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{archive} has no seek table")
        sizes = struct.unpack(f"<{2 * frames}I", file.read_at(8 * frames, file.size() - 9 - 8 * frames))[::2]
    return list(zip(accumulate(sizes, initial=0), sizes))


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at an offset of a decompressed frame, and the next record's offset."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block_end = end + 4 + int(headers["Content-Length"])
    return headers, data[end + 4 : block_end], block_end + 4


def read_record(archive: str, frame_at: int, record_at: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is read."""
    system, path = _open(archive)
    size = dict(frame_sizes(archive))[frame_at]
    with system.open_input_file(path) as file:
        data = zstandard.ZstdDecompressor().decompress(file.read_at(size, frame_at))
    return parse_record(data, record_at)[:2]


_RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the ``archives`` (a column archive of paths), frame by frame.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and payload (null for a
    revisit). Size and digest of a stored payload are taken from the payload itself; those of a
    revisit are the ones that its headers give for the full payload."""
    number = lambda name: int(name.rpartition(":")[2].rstrip(">"))

    def frames(batches):
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                rows = [(archive, *frame) for frame in frame_sizes(archive)]
                yield _table(rows, pa.schema([("archive", pa.string()), ("at", pa.int64()), ("size", pa.int64())]))

    def records(batches):
        for batch in batches:
            for archive, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                system, path = _open(archive)
                with system.open_input_file(path) as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
                rows, place = [], 0
                while place < len(data):
                    headers, block, place = parse_record(data, place)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if headers["WARC-Type"] == "response":
                        facts = len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload
                    else:
                        length = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
                        facts = int(length[16:]), headers["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", number(headers["WARC-Refers-To"]), None
                    rows.append((number(headers["WARC-Record-ID"]), *facts))
                yield _table(rows, _RECORDS)

    found = archives.select("archive").distinct().mapInArrow(frames, "archive string, at long, size long").repartition("archive", "at")
    return found.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: size, digest and type of each record."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index).drop("payload")
