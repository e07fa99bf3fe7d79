"""WARC archives in seekable Zstandard bundles.

Records are packed into independent Zstandard frames; each bundle ends with a
skippable frame that holds the seek table (compressed and plain size of every
frame), so any tool can reach a record by decompressing one frame.  An index
table maps record ids to bundle, frame and offset inside the frame.

Pages with equal payloads are stored once: the smallest id is the response, the
others are revisit records that name it.  Bundles are written by the tasks to the
given folder under names of their own; only bundles of successful tasks are in
the index, so a lost or repeated task leaves at most a stray file, never a wrong
record.

Defined results: a null payload is empty; rows that repeat an id are all written;
a null id is written without a record name and, if its payload occurs under
another id, revisits that; an empty table gives no bundle and an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.staging import stage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by URI or plain path."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def link_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` with ``refers_to``: for payloads of at least
    ``min_bytes`` that a smaller id also has, the smallest such id, else null."""
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload")).withColumn("_sha", F.sha1("payload"))
    digests = pages.select("page_id", F.sha1(body).alias("_sha"), F.octet_length(body).alias("_n"))
    first = digests.where(F.col("_n") >= min_bytes).groupBy("_sha").agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies"))
    shared = first.where("_copies > 1").select("_sha", "_first")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return keyed.join(shared, "_sha", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit has no body but keeps the payload's digest and length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    head += ["Content-Type: text/html", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(head).encode() + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(value) if (value := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), rest[: int(fields["Content-Length"])],
            int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], number("WARC-Refers-To"))


class BundleWriter:
    """Writes records into one bundle and remembers where each one lies."""

    def __init__(self, folder: str):
        system, path = _open_folder(folder)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.codec = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.records: list[tuple[int | None, int, int]] = []
        self.buffer = bytearray()
        self.written = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, len(self.buffer), len(record)))
        self.buffer += record

    def flush(self) -> list[tuple]:
        """End the frame; returns the index rows of its records."""
        if not self.records:
            return []
        frame = self.codec.compress(bytes(self.buffer))
        self.file.write(frame)
        rows = [(i, self.name, len(self.frames), self.written, len(frame), start, size) for i, start, size in self.records]
        self.frames.append((len(frame), len(self.buffer)))
        self.written += len(frame)
        self.buffer, self.records = bytearray(), []
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.file.close()


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) into ``folder``; returns the index."""
    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)
    linked = link_copies(pages, min_bytes)

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*found)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in INDEX.split(", ")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in range(len(batch)):
                page_id, url, payload, refers_to = (batch.column(i)[row].as_py() for i in range(4))
                bundle = bundle or BundleWriter(folder)
                bundle.add(page_id, record_bytes(page_id, url, payload, refers_to, date))
                if len(bundle.buffer) >= FRAME_BYTES:
                    yield rows(bundle.flush())
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            yield rows(bundle.flush())
            bundle.close()

    # Stored at once: evaluating the index again would write the bundles again.
    return stage(linked.mapInArrow(write, INDEX), "warc-index")


def read_seek_table(folder: str, bundle: str) -> list[tuple[int, int]]:
    """``(start, size)`` of every frame, from the bundle's footer."""
    system, path = _open_folder(folder)
    with system.open_input_file(f"{path}/{bundle}") as file:
        end = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, end - 9 - 8 * count))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records of ``index`` read from their bundles, each frame decompressed once.

    Filter the index to fetch single records.  Revisits have an empty payload and
    the length and digest of the page they refer to.
    """
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list(F.struct("record_start", "record_bytes"))).alias("r"))
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        tables: dict[str, list[tuple[int, int]]] = {}
        codec = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle, frame, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if bundle not in tables:
                    tables = {bundle: read_seek_table(folder, bundle)}
                start, size = tables[bundle][frame]
                with system.open_input_file(f"{path}/{bundle}") as file:
                    plain = codec.decompress(file.read_at(size, start))
                found = [parse_record(plain[r["record_start"]: r["record_start"] + r["record_bytes"]]) for r in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    return frames.mapInArrow(read, RECORDS)
