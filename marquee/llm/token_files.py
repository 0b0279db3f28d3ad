"""Token-id files that can be read in part.

A shard file holds the ids of many documents as independent zstandard frames,
each of about ``FRAME_BYTES``, with a trailing seek table in the public
seekable format: every frame's compressed and plain size and checksum, in a
skippable frame that ordinary decoders ignore.  An index table next to the
shards says where each document lies.  A reader opens a shard, reads the seek
table at its end and decompresses only the frames that hold what it wants.

Each task writes files under names of its own, and only what finished tasks
report is in the index, so a task that runs twice leaves nothing wrong.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import slices
from marquee.llm.tokens import encoder

FRAME_BYTES = 1 << 20
#: Numbers of the seekable zstandard format: the skippable frame that holds the table, the table's end.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
INDEX = "index"
INDEX_SCHEMA = ("doc_id long, shard int, file string, frame int, frame_offset long, "
                "start_in_shard long, n_tokens long")


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's URI, as tasks can open it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


class FrameWriter:
    """Writes blocks of bytes as frames, and the seek table at the end."""

    def __init__(self, out):
        self.out, self.entries = out, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.entries.append(struct.pack("<III", len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameReader:
    """Reads single frames of a file by its seek table."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        source.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]

    def frame(self, k: int) -> bytes:
        packed, plain, checksum = self.table[k].tolist()
        self.source.seek(int(self.starts[k]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=plain)
        if len(data) != plain or _checksum(data) != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Tokenize documents (doc_id, text) and write their ids to ``folder`` in ascending doc_id order.

    Each document's ids (little-endian, unsigned, 32 bits) are followed by
    ``end_id``; a null or empty text has that one only.  A null doc_id comes
    first; rows that repeat a doc_id are written one after the other.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.zst"
        store_of, path = store(folder)
        ordered = (part for batch in batches for part in slices(batch, 16 << 20))  # larger slices repeat fewer words
        if (first := next(ordered, None)) is None:
            return
        with store_of.open_output_stream(f"{path}/{name}", compression=None) as out:
            frames, held, held_bytes, total = FrameWriter(out), [], 0, 0
            while first is not None:
                rows = []
                for doc_id, ids in zip(first.column(0).to_pylist(),
                                       encoder(tokenizer_path).encode_all(first.column(1)).to_pylist()):
                    ids += end
                    rows.append((doc_id, shard, name, len(frames.entries), held_bytes // 4, total, len(ids) // 4))
                    held.append(ids)
                    held_bytes += len(ids)
                    total += len(ids) // 4
                    if held_bytes >= FRAME_BYTES:
                        frames.add(b"".join(held))
                        held, held_bytes = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], INDEX_NAMES)
                first = next(ordered, None)
            if held:
                frames.add(b"".join(held))
            frames.close()

    filesystem, path = store(folder)
    filesystem.create_dir(path, recursive=True)
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/{INDEX}"))


INDEX_NAMES = [column.split(" ")[0] for column in INDEX_SCHEMA.split(", ")]
INDEX_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[column.split(" ")[1]]
               for column in INDEX_SCHEMA.split(", ")]


def read_index(spark, folder: str) -> DataFrame:
    """Where each document lies, and ``start``: the ids of all documents before it."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # a row for each file
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return (index.join(before, "shard")
            .select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens",
                    "file", "frame", "frame_offset"))


def read_token_files(wanted: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents in ``wanted``, rows of :func:`read_index`, from the files.

    Returns doc_id, start, ids (binary, little-endian unsigned 32-bit).  Only
    frames that hold a wanted document are decompressed, each once.
    """
    return _from_files(wanted, folder, "ids binary", lambda ids: {"ids": ids})


def token_digests(wanted: DataFrame, folder: str) -> DataFrame:
    """Length and checksum of each wanted document's ids, read from the files: doc_id, start, n_tokens, ids_crc32."""
    return _from_files(wanted, folder, "n_tokens long, ids_crc32 long",
                       lambda ids: {"n_tokens": len(ids) // 4, "ids_crc32": crc32(ids)})


def _from_files(wanted: DataFrame, folder: str, schema: str, derive) -> DataFrame:
    found = wanted.sparkSession.createDataFrame([], f"doc_id long, start long, {schema}").schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(found)
        store_of, path = store(folder)
        opened, at, data = ("", None), None, b""
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = []
                for r in part.to_pylist():
                    if opened[0] != r["file"]:
                        opened, at = (r["file"], FrameReader(store_of.open_input_file(f"{path}/{r['file']}"))), None
                    if at != r["frame"]:
                        at, data = r["frame"], opened[1].frame(r["frame"])
                    ids = data[4 * r["frame_offset"]:4 * (r["frame_offset"] + r["n_tokens"])]
                    rows.append({"doc_id": r["doc_id"], "start": r["start"], **derive(ids)})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return (wanted.repartition("file", "frame").sortWithinPartitions("file", "frame", "frame_offset")
            .mapInArrow(read, found))
