"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut a text into tokens that cover its bytes.  Where a token of
each ends at the same byte, the alignment is cut: the tokens between two such
places form a group, and within a group the tokens whose bytes overlap are
linked.  Words give safe cuts: a shared end in front of tokens that both
begin with a space splits a document into short windows of token ids, and a
window that has occurred before is looked up by its ids.

The links of all documents tell how firmly two ids belong together: a pair's
count is the number of documents that link it.
"""

from __future__ import annotations

from array import array
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.tables import map_texts, saved
from marquee.llm.tokens import TextEncoder, join_pieces

#: An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 32
#: Windows that a worker remembers, and the tokens that a remembered window may have.
MAX_WINDOWS, MAX_TOKENS = 300_000, 32
#: Pairs whose counts are broadcast: the most frequent ones, which make up nearly all links.
HOT_PAIRS = 100_000

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "pairs array<bigint>, times array<int>")


class Vocabulary:
    """The bytes of each token id, their number, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = [len(t) for t in tokens]
        self.size_of = np.array(self.sizes, np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def spell(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


class PieceEncoder:
    """Encodes whole texts with a sentencepiece model, to little-endian unsigned 32-bit ids as ``bytes``.

    If no piece of the model goes on after a space, a text's ids are those of
    its words, and the encoder keeps up to ``max_cached`` words that it has seen.
    """

    def __init__(self, model: SentencePieceProcessor, max_cached: int = 300_000):
        self.model = model
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)
        self.max_cached = max_cached
        self.cached: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        whole = [not self.by_word or t[:1] == " " or t[-1:] == " " or "  " in t for t in texts]
        words = join_pieces(pa.array([None if w else t for w, t in zip(whole, texts)], pa.string()), self._words)
        return [self._ids([t])[0] if w else ids for w, t, ids in zip(whole, texts, words.to_pylist())]

    def _words(self, words: list[str]) -> list[bytes]:
        if len(self.cached) > self.max_cached:
            self.cached.clear()
        new = [w for w in words if w not in self.cached]
        found = dict(zip(new, self._ids(new)))
        self.cached |= {w: ids for w, ids in found.items() if len(w) <= 64}
        return [found[w] if w in found else self.cached[w] for w in words]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns texts between a byte-level tokenizer (a) and a sentencepiece model (b)."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.first = TextEncoder(byte_tokenizer, max_cached=200_000)
        self.first.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        model = SentencePieceProcessor(model_file=piece_model)
        self.second = PieceEncoder(model)
        self.a = Vocabulary(_byte_tokens(self.first.tokenizer))
        self.b = Vocabulary(_piece_tokens(model))
        self.windows: dict[tuple[bytes, bytes], tuple[str, int, bytes, bytes] | None] = {}

    def align_all(self, texts: list[str]) -> list[tuple]:
        """Per text: number of tokens a and b, of groups and links; groups; link pairs and how often each occurs."""
        spaced = [" " + t for t in texts]
        return [self._align(s.encode(), a, b) if len(s) > 1 else NOTHING for s, a, b in zip(
            spaced, self.first.encode_all(pa.array(spaced, pa.string())).to_pylist(), self.second.encode_all(texts))]

    def _align(self, text: bytes, ids_a: bytes, ids_b: bytes) -> tuple:
        a, b = np.frombuffer(ids_a, "<u4"), np.frombuffer(ids_b, "<u4")
        cuts_a, cuts_b = self._anchors(a, b)
        known = self.windows.get
        found = [known(ids := (ids_a[i:j], ids_b[k:m])) or self._window(*ids)
                 for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        if None in found or b"".join([w[3] for w in found]) != text:
            return NOTHING
        groups, numbers, links, _ = zip(*found)
        pairs, times = np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)
        return len(a), len(b), sum(numbers), int(times.sum()), ";".join(groups), pairs, times

    def _anchors(self, a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
        """Where both token lists begin a word at the same byte, as offsets into each one's bytes; with both ends."""
        starts_a, starts_b = np.cumsum(self.a.size_of[a]), np.cumsum(self.b.size_of[b])  # of the next token
        spaced_a, spaced_b = starts_a[:-1][self.a.spaced[a[1:]]], starts_b[:-1][self.b.spaced[b[1:]]]
        shared = np.intersect1d(spaced_a, spaced_b, assume_unique=True)
        return ([0, *(4 * np.searchsorted(starts_a, shared) + 4).tolist(), 4 * len(a)],
                [0, *(4 * np.searchsorted(starts_b, shared) + 4).tolist(), 4 * len(b)])

    def _window(self, a: bytes, b: bytes) -> tuple[str, int, bytes, bytes] | None:
        """The alignment of a window, remembered by its ids: groups, their number, linked pairs, and the bytes.

        None if the two token lists spell different bytes.
        """
        known = self.windows.get((a, b), NOTHING)
        if known is NOTHING:
            known = self._overlaps(array("I", a).tolist(), array("I", b).tolist())
            if len(a) + len(b) <= 4 * MAX_TOKENS:
                if len(self.windows) >= MAX_WINDOWS:
                    self.windows.clear()
                self.windows[a, b] = known
        return known

    def _overlaps(self, a: list[int], b: list[int]) -> tuple[str, int, bytes, bytes] | None:
        """Link the overlapping tokens of two lists over the same bytes, and cut groups where both end."""
        spelt = self.a.spell(a)
        if self.b.spell(b) != spelt:
            return None
        sizes_a, sizes_b = self.a.sizes, self.b.sizes
        ends_b = list(accumulate([sizes_b[i] for i in b]))
        groups, links = [], array("q")
        end = j = from_a = from_b = 0
        for i, token in enumerate(a):
            end += sizes_a[token]
            first = j
            while ends_b[j] < end:
                j += 1
            if first == j:  # most tokens have one partner
                links.append(token * PAIR + b[j])
            else:
                links.extend([token * PAIR + other for other in b[first:j + 1]])
            if ends_b[j] == end:
                j += 1
                if from_a == i and from_b + 1 == j:
                    groups.append(f"{token}|{b[from_b]}")
                else:
                    groups.append(f"{','.join(map(str, a[from_a:i + 1]))}|{','.join(map(str, b[from_b:j]))}")
                from_a, from_b = i + 1, j
        return ";".join(groups), len(groups), links.tobytes(), spelt


NOTHING = (0, 0, 0, 0, "", [], [])


def _byte_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Token bytes of a byte-level vocabulary, which names each byte by a printable character."""
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    # characters whose UTF-8 forms hold every byte that a text can have
    codes = (*range(0xC0), *range(0xC0, 0x800, 0x40), 0x800, *range(0x1000, 0x10000, 0x1000), 0x10000,
             *range(0x40000, 0x110000, 0x40000))
    names: dict[str, int] = {}
    for char in map(chr, codes):
        names |= zip(level.pre_tokenize_str(char)[0][0], char.encode())
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in names for c in token):
            tokens[i] = bytes([names[c] for c in token])
    return tokens


def _piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Token bytes of a sentencepiece model: U+2581 stands for a space, <0xHH> for a byte."""
    tokens = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return tokens


@cache
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """The worker's aligner for two tokenizer files, loaded once."""
    return Aligner(byte_tokenizer, piece_model)


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align two tokenizers over every whole text (doc_id, text).

    Both read the text with a space in front.  Returns per row: doc_id; the
    numbers of tokens, n_a and n_b, of groups and of links; ``groups``, the ids
    as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct linked id pairs (first
    id times ``PAIR`` plus second id), and ``times``, how often each occurs.
    A null or empty text, or one that a tokenizer changes (so that its tokens
    spell another text), has no tokens: zeros and empty values.  Repeated rows
    and null doc_ids stay as they are; other columns are left out.
    """
    def rows(keys: list, texts: list[str]) -> dict[str, list]:
        columns = zip(*aligner(byte_tokenizer, piece_model).align_all(texts))
        return {"doc_id": keys, **dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"), columns))}

    return map_texts(docs, "doc_id", "text", ALIGNED, rows)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Number of documents that link each id pair, and whether no other pair of its first id has more.

    Returns pair, n_docs, best.  ``aligned`` has one row per document.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    return (counts.withColumn("most", F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32))))
            .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")))


def link_support(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """How well the links of each document agree with those of all documents.

    Returns ``key``, n_best (links whose pair is the most frequent of its first
    id, ties included) and count_sum (the links' pair counts, added up), for
    rows with links.  ``key`` identifies a row of ``aligned``.

    The most frequent pairs make up nearly all links.  Their counts, a bounded
    number, are broadcast; only the other links are shuffled to theirs.
    """
    counts = saved(pair_counts(aligned), "pair-counts")
    hot = F.broadcast(counts.orderBy(F.desc("n_docs"), "pair").limit(HOT_PAIRS))
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    found = links.join(hot, "pair").unionByName(links.join(hot, "pair", "left_anti").join(counts, "pair"))
    return found.groupBy(key).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
