"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of hashed word shingles.  Equal sets collapse
   into one node, however many copies a document has.
2. Per node, ``PERMUTATIONS`` minima are computed; bands of ``BAND_ROWS`` of
   them put similar nodes into common buckets.
3. Nodes that buckets connect, directly or through others, form a family.
   Only the lowest four bits of each minimum are kept for comparing: packed
   signatures are compared within a family by counting equal digits, which,
   corrected for chance collisions, estimates the similarity.
4. Pairs near the threshold or above it are confirmed on the full sets, best
   estimates first, and only where they would connect two groups.  So a group
   of thousands of near copies yields a few thousand links, never all pairs.

A family's comparisons are split into blocks of bounded size, so one huge
family spreads over many tasks.  A pair at exactly the threshold misses all
bands with a probability of about 3e-6, and has an estimate too low to be
confirmed with one of about 3e-7.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import map_texts, saved
from marquee.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 42, 6
PERMUTATIONS = 256
#: Shingle hashes (8 bytes each) that one block of a family holds, or one node if that has more.
BLOCK_SHINGLES = 2_000_000
#: Estimates this far below the threshold are not confirmed: over five standard errors.
MARGIN = 0.14
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Letters A-Z are folded, words end at ASCII white space.  A text of fewer
    than ``size`` words is one shingle; one without words has none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(found))
    rolled = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = (rolled ^ each[k:k + len(rolled)]) * _MIX
        rolled ^= rolled >> np.uint64(31)
    return np.unique(rolled)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each permutation over a set of shingles."""
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 1024):  # blocks that stay in the processor's cache
        part = folded[start:start + 1024, None] * _FACTORS + _OFFSETS
        np.minimum(low, part.min(axis=0), out=low)
    return low


def packed_digits(low: np.ndarray) -> bytes:
    """The lowest four bits of each minimum, two to a byte."""
    digits = (low & np.uint32(15)).astype(np.uint8)
    return (digits[::2] | digits[1::2] << 4).tobytes()


def band_keys(low: np.ndarray) -> list[int]:
    """One 64-bit bucket key per band; different bands never share one but by chance."""
    rows = low[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = (keys ^ rows[:, k]) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64).tolist()


def similarities(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarities of a packed signature (64-bit words) to several ones.

    Equal four-bit digits are counted; unequal minima agree in them one time
    in sixteen, which is taken off.
    """
    differ = many ^ one
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1)
    return 1 - unequal / (PERMUTATIONS * (15 / 16))


def prints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): row_key, n_shingles, node (a digest of the set), digits and bands.

    row_key is a hash of the id and the text; the last three are null for an
    empty set.
    """

    def run(rows: list[dict], texts: list[str]) -> dict[str, list]:
        sets = [shingle_set(t, size) for t in texts]
        lows = [minima(s) if len(s) else None for s in sets]
        return {"doc_id": [r["doc_id"] for r in rows], "row_key": [r["row_key"] for r in rows],
                "n_shingles": list(map(len, sets)), "node": list(map(_digest, sets)),
                "digits": [None if low is None else packed_digits(low) for low in lows],
                "bands": [None if low is None else band_keys(low) for low in lows]}

    keyed = docs.select(F.struct("doc_id", _row_key().alias("row_key")).alias("row"), "text")
    return map_texts(keyed, "row", "text",
                     "doc_id long, row_key long, n_shingles long, node binary, digits binary, bands array<long>", run)


def _row_key():
    return F.xxhash64("doc_id", "text")


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id
    that links reach), kept (doc_id = component_id), node (a digest of the
    shingle set), row_key.  Documents without words are linked with nothing.  Rows
    that repeat a doc_id are documents of their own.  A row without a doc_id is
    linked with rows of an equal set only, and kept if none of them has an id.
    """
    found = saved(prints(docs, size), "shingle-prints")
    first = found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    families = _families(found)
    members = docs.join(first.join(families, "node").select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    links = saved(_links(members, families, size, min_percent), "duplicate-links")
    groups = connected_components(families.select(F.col("node").alias("id")), links)
    lowest = (groups.join(first, groups["id"] == first["node"]).groupBy("label")
              .agg(F.min("first_id").alias("component_id")))
    linked = groups.join(lowest, "label").select(F.col("id").alias("node"), "component_id")
    by_node = first.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("lowest"))
    return (found.join(by_node, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.coalesce("lowest", "doc_id"), F.isnull("lowest")).alias("kept"),
                    "node", "row_key"))


def _families(found: DataFrame) -> DataFrame:
    """(node, n, digits, family): the nodes that share a bucket with another one."""
    signed = saved(found.where("node is not null").select("node", F.col("n_shingles").alias("n"), "digits", "bands")
                   .dropDuplicates(["node"]), "signatures")
    keys = signed.select(F.explode("bands").alias("key"), "node")
    shared = (keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low != high").select("key", "low"))
    pairs = saved(keys.join(shared, "key").where("node != low").select(F.col("node").alias("src"),
                                                                       F.col("low").alias("dst")).distinct(), "bucket-pairs")
    members = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    family = connected_components(members, pairs).select(F.col("id").alias("node"), F.col("label").alias("family"))
    return saved(signed.select("node", "n", "digits").join(family, "node"), "families")


def _links(docs: DataFrame, families: DataFrame, size: int, min_percent: int) -> DataFrame:
    """(src, dst): confirmed links that connect what the threshold connects within each family.

    ``docs`` has at least one document of each node.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))

    def sets(ids: list, texts: list[str]) -> dict[str, list]:
        found = [s for t in texts if len(s := shingle_set(t, size))]
        return {"node": list(map(_digest, found)), "shingles": [s.tobytes() for s in found]}

    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    full = (map_texts(docs, "doc_id", "text", "node binary, shingles binary", sets)
            .join(placed, "node").dropDuplicates(["node"]))
    # every two blocks of a family meet once, in the group (smaller block, larger block)
    met = full.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    grouped = met.select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                         "node", "digits", "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(confirmed_links(group, min_percent), columns=["src", "dst"])

    return grouped.groupBy("family", "one", "two").applyInPandas(compare, "src binary, dst binary")


def confirmed_links(group: pd.DataFrame, min_percent: int) -> list[tuple[bytes, bytes]]:
    """Links among the nodes of a group (node, digits, shingles) that span its connected parts."""
    nodes = group["node"].tolist()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    digits = np.frombuffer(b"".join(group["digits"]), np.uint64).reshape(len(nodes), -1)
    sizes = np.array(list(map(len, sets)))
    part = np.arange(len(nodes))  # each node's connected part
    members = {i: [i] for i in range(len(nodes))}
    links = []
    for margin in (-0.1, MARGIN):  # clear cases first: they spare most of the close ones
        for i in range(len(nodes) - 1):
            far = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
            ratio = np.minimum(sizes[far], sizes[i]) * 100 >= np.maximum(sizes[far], sizes[i]) * min_percent
            far = far[ratio]
            guess = similarities(digits[i], digits[far])
            near = guess >= min_percent / 100 - margin
            for j in far[near][np.argsort(-guess[near], kind="stable")].tolist():
                if part[i] != part[j] and similar(sets[i], sets[j], min_percent):
                    links.append((nodes[i], nodes[j]))
                    small, large = sorted((part[i], part[j]), key=lambda p: len(members[p]))
                    part[members[small]] = large
                    members[large] += members.pop(small)
    return links


def similar(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Whether two sorted sets reach the similarity exactly."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * common >= min_percent * (len(a) + len(b) - common)


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all its columns; see :func:`near_duplicates`.

    Rows that repeat both doc_id and text count as one document.
    """
    chosen = near_duplicates(docs, size, min_percent).where("kept").select(F.col("row_key").alias("__key"))
    return (docs.withColumn("__key", _row_key()).join(chosen, "__key", "left_semi")
            .dropDuplicates(["__key"]).select(docs.columns))
