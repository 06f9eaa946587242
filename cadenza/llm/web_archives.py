"""Web pages in WARC bundles of seekable Zstandard.

A bundle is a file of independent Zstandard frames with some records each, so one
frame can be read alone. A seek table in the last, skippable frame gives the frames'
sizes, in the published seekable format, and every reader of Zstandard can read the
whole file. An index maps each record to its bundle, frame and place in the frame.

Pages with the same content are stored once: the page with the smallest id is a
`response`, the others are `revisit` records that name it. A null payload is empty.
Rows with a null id are left out; repeated rows become a record each, also those that
repeat an id with other content. Readers check every payload against its digest.

Bundles are written by tasks that may run more than once. Each attempt writes files
under names of its own, and only the index, written when all is done, says which
count.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20  # uncompressed records in one frame, about
BUNDLE_BYTES = 1 << 25  # compressed size at which a bundle is closed, about
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_DATE = "1970-01-01T00:00:00Z"  # the pages carry no date, and equal input gives equal bundles

INDEX_SCHEMA = "page_id long, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes, original: int) -> bytes:
    """One record; its payload is left out if another page, `original`, has it."""
    revisit = original != page_id
    body = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    if revisit:
        fields["WARC-Refers-To"] = record_id(original)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of each record in a run of records."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame, from each frame's compressed and full size."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_sizes(bundle: pa.NativeFile) -> list[tuple[int, int]]:
    """Each frame's compressed and full size, from the end of an open bundle."""
    end = bundle.size() - 9
    frames, _, magic = struct.unpack("<IBI", bundle.read_at(9, end))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    return list(struct.iter_unpack("<II", bundle.read_at(8 * frames, end - 8 * frames)))


def read_frame(bundle: pa.NativeFile, sizes: list[tuple[int, int]], frame: int) -> bytes:
    """The records of one frame of an open bundle; no other frame is read."""
    packed, full = sizes[frame]
    start = sum(s for s, _ in sizes[:frame])
    return zstandard.ZstdDecompressor().decompress(bundle.read_at(packed, start), max_output_size=max(1, full))


class BundleWriter:
    """Collects records into frames and bundles, and says where each one went."""

    def __init__(self, folder: str) -> None:
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.attempt = uuid.uuid4().hex
        self.bundles = 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._open()

    def _open(self) -> None:
        self.name = f"{self.attempt}-{self.bundles}.warc.zst"
        self.frame, self.done, self.sizes = io.BytesIO(), io.BytesIO(), []

    def add(self, page_id: int, record: bytes) -> tuple[int, str, int, int, int]:
        if self.frame.tell() >= FRAME_BYTES:
            self._end_frame()
            if self.done.tell() >= BUNDLE_BYTES:
                self.close()
        place = (page_id, self.name, len(self.sizes), self.frame.tell(), len(record))
        self.frame.write(record)
        return place

    def _end_frame(self) -> None:
        if self.frame.tell():
            packed = self.compressor.compress(self.frame.getvalue())
            self.sizes.append((len(packed), self.frame.tell()))
            self.done.write(packed)
            self.frame = io.BytesIO()

    def close(self) -> None:
        """Write the open bundle, if it has records, and begin another."""
        self._end_frame()
        if self.sizes:
            with self.files.open_output_stream(f"{self.root}/{self.name}", compression=None) as out:
                out.write(self.done.getbuffer())
                out.write(seek_table(self.sizes))
            self.bundles += 1
        self._open()


def originals(pages: DataFrame) -> DataFrame:
    """(page_id, sha1, original) with the smallest page_id of the same payload. Only
    ids and digests are shuffled, and the minimum is combined before the shuffle."""
    keys = pages.select("page_id", "sha1")
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("original"))
    return keys.join(first, "sha1").select("page_id", "sha1", "original").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) as bundles into a new folder, which all
    executors reach, and return the index, kept in the folder as parquet."""
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1")).where("page_id IS NOT NULL")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, places = BundleWriter(f"{folder}/bundles"), []
        for batch in batches:
            for page_id, url, html, original in zip(*(batch.column(k) for k in range(4))):
                page_id, payload = page_id.as_py(), (html.as_py() or "").encode()
                places.append(writer.add(page_id, warc_record(page_id, url.as_py(), payload, original.as_py())))
        writer.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[k] for p in places], t) for k, t in enumerate((pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
            ["page_id", "bundle", "frame", "offset", "length"],
        )

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(f"{root}/bundles", recursive=True)
    pages.join(originals(pages), ["page_id", "sha1"]).select("page_id", "url", "html", "original").mapInArrow(written, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the indexed bundles in a folder: page_id, payload_bytes and
    payload_digest of the full payload, record_type, refers_to, url, and the payload
    that the record itself holds."""
    bundles = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").select("bundle").distinct()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with reader.open_input_file(f"{base}/bundles/{name}") as bundle:
                    sizes = frame_sizes(bundle)
                    for frame in range(len(sizes)):
                        yield _record_batch(list(parse_records(read_frame(bundle, sizes, frame))))

    return bundles.repartition("bundle").mapInArrow(records, RECORD_SCHEMA)


def read_pages(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records of the pages in `wanted` (page_id), with the columns of
    `read_archives`. Of each bundle, only the seek table and the frames that hold
    wanted records are read."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    places = index.join(wanted.select(F.col("page_id").cast("long")).distinct(), "page_id")
    frames = places.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"), F.collect_list("length").alias("lengths"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with reader.open_input_file(f"{base}/bundles/{row['bundle']}") as bundle:
                    data = read_frame(bundle, frame_sizes(bundle), row["frame"])
                yield _record_batch([r for at, size in zip(row["offsets"], row["lengths"]) for r in parse_records(data[at : at + size])])

    return frames.mapInArrow(records, RECORD_SCHEMA)


def _page(identifier: str | None) -> int | None:
    return int(identifier[len("<urn:page:") : -1]) if identifier else None


def checked(fields: dict[str, str], body: bytes) -> tuple[int, str]:
    """Length and digest of a record's full payload. Those of a response are worked out
    from the payload itself, and an error tells if the record states others."""
    stated = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and stated != (len(body), digest(body)):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return stated


def _record_batch(records: list[tuple[dict[str, str], bytes]]) -> pa.RecordBatch:
    heads = [head for head, _ in records]
    payloads = [checked(head, body) for head, body in records]
    columns = {
        "page_id": pa.array([_page(h["WARC-Record-ID"]) for h in heads], pa.int64()),
        "payload_bytes": pa.array([size for size, _ in payloads], pa.int64()),
        "payload_digest": pa.array([sha1 for _, sha1 in payloads], pa.string()),
        "record_type": pa.array([h["WARC-Type"] for h in heads], pa.string()),
        "refers_to": pa.array([_page(h.get("WARC-Refers-To")) for h in heads], pa.int64()),
        "url": pa.array([h["WARC-Target-URI"] for h in heads], pa.string()),
        "payload": pa.array([body for _, body in records], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
