"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton knows every run of words of every item.  Streaming a document's
words through it gives, at each word, the longest run ending there that some
item holds; a run of ``window`` words or more is contamination, and so is a
whole item that is shorter than a window.  Cost per document word is constant,
whatever the number of items.

The items are a stated query set: they are read into blocks of at most
``block_words`` words, each block becomes one automaton sent to the executors,
and every document passes every block.  A pass ends before the next block is
read, so more items mean more passes, not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

WINDOW = 10
#: Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of items, each a list of words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in found] for _, found in items]
        for ids in coded:
            last = 0
            for c in ids:
                last = self._extend(last, c)
        #: The state on a state's link path that stands for the last ``window`` words.
        self.window_state = [0] * len(self.length)
        for v in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            up = self.link[v]
            self.window_state[v] = v if self.length[up] < window <= self.length[v] else self.window_state[up]
        self.window_items: dict[int, set[int]] = {}
        self.short_items: dict[int, set[int]] = {}
        for k, ids in enumerate(coded):
            state = 0
            for n, c in enumerate(ids, 1):
                state = self.next[state][c]
                if n >= window:
                    self.window_items.setdefault(self.window_state[state], set()).add(k)
            if 0 < len(ids) < window:
                self.short_items.setdefault(state, set()).add(k)
        self.shortest = min([window, *(len(ids) for ids in coded if ids)])

    def _extend(self, last: int, c: int) -> int:
        known = self.next[last].get(c)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, c, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][c]
            same = self.length[known] == self.length[last] + 1
            self.link[new] = known if same else self._clone(last, c, known)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _clone(self, last: int, c: int, known: int) -> int:
        """Split off the shorter runs of ``known``, which also occur elsewhere."""
        copy = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last != -1 and self.next[last].get(c) == known:
            self.next[last][c] = copy
            last = self.link[last]
        return copy

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words (start, end) held by items, merged, and the items' numbers."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
        for start, end in edges.reshape(-1, 2).tolist():  # only runs of known words can match
            if end - start >= self.shortest:
                self._walk(ids[start:end].tolist(), start, spans, items)
        return merged(spans), items

    def _walk(self, ids: list[int], start: int, spans: list, items: set[int]) -> None:
        state = matched = 0
        for end, c in enumerate(ids, start + 1):
            while c not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]  # the root knows every word of the vocabulary
            state = self.next[state][c]
            matched += 1
            if matched >= self.window:
                spans.append((end - self.window, end))
                items |= self.window_items[self.window_state[state]]
            if self.short_items:
                v = state if matched == self.length[state] else self.link[state]
                while v > 0:
                    if v in self.short_items:
                        spans.append((end - self.length[v], end))
                        items |= self.short_items[v]
                    v = self.link[v]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, in blocks of at most ``block_words`` words (or one item)."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = words(text or "")
        if block and size + len(found) > block_words:
            yield block
            block, size = [], 0
        if found:
            block.append((item_id, found))
            size += len(found)
    if block:
        yield block


def mark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = 1_000_000) -> DataFrame:
    """Add what the items cover to ``docs``: every row stays, with all its columns.

    New columns: ``n_words``, ``hit_spans`` (array of word positions start,
    end), ``hit_items`` (ids as strings, sorted, distinct).  They replace
    columns of these names.  A null or empty text has no words and no hits;
    items without words match nothing, and those without an id are not listed.
    """
    kept = [c for c in docs.columns if c not in NEW_COLUMNS]
    return _marked(docs.select(kept), items, window, block_words).withColumnsRenamed({f"__{c}": c for c in NEW_COLUMNS})


NEW_COLUMNS = ("n_words", "hit_spans", "hit_items")


def _marked(docs: DataFrame, items: DataFrame, window: int, block_words: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` with the new columns under private names, so that none of their own is touched."""
    spans_of = "array<struct<start:bigint,end:bigint>>"
    out = docs.withColumns({"__n_words": F.lit(0).cast("long"), "__hit_spans": F.array().cast(spans_of),
                            "__hit_items": F.array().cast("array<string>")})
    share = docs.sparkSession.sparkContext.broadcast
    automaton = None
    for block in item_blocks(items, block_words):
        if automaton:
            checkpoint_root(docs.sparkSession)
            out = out.checkpoint()
            automaton.unpersist()
        automaton = share(ItemAutomaton(block, window))
        out = out.mapInArrow(_pass(automaton), out.schema)
    if not automaton:  # no items with words: only the words are counted
        out = out.mapInArrow(_pass(share(ItemAutomaton([], window))), out.schema)
    return out


def _pass(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            names = batch.schema.names
            counts, spans, items = [], [], []
            for text, before, listed in zip(*[batch.column(names.index(c)).to_pylist() for c in ("text", "__hit_spans", "__hit_items")]):
                found = words(text or "")
                hits, numbers = known.find(found)
                if before:
                    hits = merged(hits + [(s["start"], s["end"]) for s in before])
                counts.append(len(found))
                spans.append([{"start": a, "end": b} for a, b in hits])
                items.append(sorted({*listed, *(known.names[k] for k in numbers)} - {None}))
            for name, values in (("__n_words", counts), ("__hit_spans", spans), ("__hit_items", items)):
                at = names.index(name)
                batch = batch.set_column(at, name, pa.array(values, batch.schema.field(at).type))
            yield batch
        batch = None
        pa.default_memory_pool().release_unused()  # the worker stays alive for other tasks

    return run


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words hit, items with occurring windows and their digest."""
    marked = mark_hits(docs.select("doc_id", "text"), items, window)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         (F.size("hit_spans") > 0).alias("contaminated"))


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                         max_coverage: float = 0.5) -> DataFrame:
    """Cut the words that items cover out of the texts; columns and clean rows stay as they are.

    A document of which items cover more than ``max_coverage`` of the words
    is dropped: what would be left is not a text any more.
    """
    covered = F.aggregate("__hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    marked = _marked(docs, items, window).where(covered <= F.col("__n_words") * max_coverage)
    cleaned = marked.withColumn("text", F.when(F.size("__hit_spans") == 0, F.col("text"))
                                .otherwise(without_words(F.col("text"), F.col("__hit_spans"))))
    return cleaned.select(docs.columns)


def without_words(text: Column, spans: Column) -> Column:
    """The text without the words of the spans (word positions start, end) and what stands between them."""
    # a text has one gap more than words: gap i stands before word i
    units = F.arrays_zip(F.split(text, WORD.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(WORD.pattern), F.lit(0)).alias("word"))

    def left(unit: Column, i: Column) -> Column:
        inside = F.exists(spans, lambda s: (s["start"] < i) & (i < s["end"]))
        cut = F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"]))
        return F.concat(F.when(inside, "").otherwise(unit["gap"]),
                        F.when(cut, "").otherwise(F.coalesce(unit["word"], F.lit(""))))

    return F.array_join(F.transform(units, left), "")
