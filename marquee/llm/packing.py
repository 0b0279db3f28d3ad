"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths.  So Spark counts them, the packing is planned on
the counts, and Spark gives every piece its place.

The plan closes gaps exactly where it can: for the gap behind a sequence's
first pieces it looks for one, two or three available lengths with exactly
that sum, and uses such a combination as often as the counts allow.  Gaps that
nothing fills exactly take the longest piece that fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import map_texts, saved
from marquee.llm.tokens import encoder

CAPACITY = 4096
#: Pieces of one length that one task numbers, about.
RANKED_PER_TASK = 500_000


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each document (doc_id, text), append ``end_id`` and cut it after every ``capacity`` ids.

    Returns per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers).  A null or empty text is one piece of one id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        for doc_id, found in zip(ids, encoder(tokenizer_path).encode_all(pa.array(texts, pa.string())).to_pylist()):
            whole = found + end
            for k, at in enumerate(range(0, len(whole), 4 * capacity)):
                part = whole[at:at + 4 * capacity]
                for name, value in zip(out, (doc_id, k, at // 4, len(part) // 4, crc32(part))):
                    out[name].append(value)
        return out

    return map_texts(docs, "doc_id", "text", "doc_id long, piece int, start long, length long, ids_crc32 long", run)


class _Lengths:
    """Available lengths with their counts, and an index of the sums of two of them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count = [0] * (capacity + 1)
        for length, n in counts.items():
            self.count[length] = n
        self.present = sum(1 << length for length, n in enumerate(self.count) if n)
        self.pair_sums, self.changes = 0, 0
        self._index()

    def _index(self) -> None:
        sums, left = 0, self.present
        while left:
            low = left & -left
            sums |= self.present << (low.bit_length() - 1)
            left ^= low
        self.pair_sums, self.changes = sums, 0

    def take(self, length: int, n: int) -> None:
        self.count[length] -= n
        if not self.count[length]:
            self.present ^= 1 << length
            self.changes += 1
            if self.changes >= 32:  # until then the index holds some sums too many, which are checked
                self._index()

    def longest(self, limit: int) -> int:
        """The longest available length up to ``limit``, or 0."""
        return max((self.present & ((2 << max(limit, 0)) - 1)).bit_length() - 1, 0)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths with this sum, the first as long as possible."""
        if not self.pair_sums >> total & 1:
            return ()
        a = self.longest(total - 1)
        while 2 * a >= total:
            if self.count[total - a] > (2 * a == total):
                return a, total - a
            a = self.longest(a - 1)
        return ()

    def filling(self, gap: int) -> tuple[int, ...]:
        """One to three available lengths that fill ``gap`` exactly."""
        if self.count[gap]:
            return (gap,)
        if two := self.pair(gap):
            return two
        a = self.longest(gap - 2)
        while 3 * a >= gap:
            if (two := self.pair(gap - a)) and max(two) <= a and self.count[a] > two.count(a):
                return a, *two
            a = self.longest(a - 1)
        return ()


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of the pieces, number of such sequences), using up the counts of each length."""
    free, out = _Lengths(counts, capacity), []
    while first := free.longest(capacity):
        lengths = [first]
        free.take(first, 1)
        while gap := capacity - sum(lengths):
            more = free.filling(gap) or (free.longest(gap),)
            if not more[0]:
                break
            for length in more:
                free.take(length, 1)
            lengths += more
        kinds = {length: lengths.count(length) for length in lengths}
        again = min(free.count[length] // n for length, n in kinds.items())
        for length, n in kinds.items():
            if again:
                free.take(length, again * n)
        out.append((tuple(lengths), again + 1))
    return out


def places(planned: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For the pieces of each length, numbered from 0: from which number on they go where.

    Columns length, first (number), sequence_id (of that one; the next pieces
    go to the next sequences), offset; sorted by length and first.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in planned:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence_id", "offset"]).sort_values(["length", "first"])


def pack(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, start, length, ids_crc32).

    Every piece gets a place; sequences are filled from offset 0 without gaps
    and hold at most ``capacity`` ids.  What goes to the driver is a count per
    length, at most ``capacity`` rows.
    """
    counts = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}
    spots = places(plan(counts, capacity))
    key = spots["length"].to_numpy(np.int64) << 44 | spots["first"].to_numpy(np.int64)
    first, sequence, offset = (spots[c].to_numpy(np.int64) for c in ("first", "sequence_id", "offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, number = batch.columns
            number = number.to_numpy(zero_copy_only=False)
            length = batch.column(batch.schema.names.index("length")).to_numpy(zero_copy_only=False)
            at = np.searchsorted(key, length << 44 | number, "right") - 1
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return _numbered(found, sum(counts.values())).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _numbered(found: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, with a frequent length split over many tasks."""
    parts = -(-total // RANKED_PER_TASK)
    order = ["doc_id", "piece", "start", "ids_crc32"]
    split = found.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = (split.groupBy("length", "part").count()
              .select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                                         - F.col("count")).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    return (split.withColumn("within", within).join(before, ["length", "part"])
            .select(*found.columns, (F.col("before") + F.col("within")).alias("number")))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack whole documents; see :func:`pieces` and :func:`pack`."""
    return pack(saved(pieces(docs, tokenizer_path, end_id, capacity), "token-pieces"), capacity)
