"""Tokenizing whole texts fast: a word cache in front of the ``tokenizers`` library.

Byte-pair encoding never merges across a space, so a text's ids are the ids
of its space-delimited pieces, one after the other.  Each worker keeps the
words it has seen; a new plain word goes straight to the tokenizer's BPE
model, anything else through its full pipeline.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A Latin word and the ASCII punctuation behind it (no apostrophe: it may start a contraction).
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)\Z")
#: A space followed by more white space belongs to a longer run, which is one unit.
SPACE_RUN = re.compile(r" (?:\s|\Z)")
BEFORE_SPACES = re.compile(r"(?<=\S)(?= )")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``bytes``.

    ``spaces_count`` tells whether the vocabulary keeps the space in front of
    a word (byte-level BPE) or drops white space.  The cache is emptied when
    it holds ``max_cached`` words, which bounds a worker's memory; words over
    64 characters are not kept.
    """

    def __init__(self, path: str, max_cached: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spaces_count = self.tokenizer.normalizer is None
        self.max_cached = max_cached
        self.cached: dict[str, bytes] = {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        known = [chr(c) for c in range(33, 256) if chr(c).isprintable()]
        self.byte_names = {ord(c): level.pre_tokenize_str(c)[0][0] for c in known}
        self.gap = level.pre_tokenize_str(" ")[0][0] if self.spaces_count else ""
        size = self.tokenizer.get_vocab_size()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(size)]
        self.line_break = self._exact("\n")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; of an empty one, no bytes."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text (null: no bytes), as a binary array.

        Arrow splits the texts and finds the distinct pieces; Python only
        handles those.
        """
        if len(self.cached) > self.max_cached:
            self.cached.clear()
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.spaces_count:
            return self._join(texts)
        heads, rests = [], []
        for text in texts.to_pylist():
            if SPACE_RUN.search(text):
                heads.append(b"".join([self._exact(unit) for unit in BEFORE_SPACES.split(text)]))
                rests.append(None)
            else:
                first, space, rest = text.partition(" ")
                heads.append(self._exact(first) if first else b"")
                rests.append(rest if space else None)
        tails = pc.fill_null(self._join(pa.array(rests, pa.string())), b"")
        return pc.binary_join_element_wise(pa.array(heads, pa.binary()), tails, b"")

    def _join(self, texts: pa.Array) -> pa.Array:
        return join_pieces(texts, lambda pieces: [self._piece(p) for p in pieces])

    def _piece(self, piece: str, gap: str | None = None) -> bytes:
        """Ids of a piece between two spaces, with the space before it where spaces count."""
        gap = self.gap if gap is None else gap
        plain = PLAIN_WORD.match(piece)
        if plain:
            word, tail = plain.groups()
            return self._word(gap + word) + self._word(tail) if tail else self._word(gap + word)
        lines = piece.split("\n")
        if len(lines) > 1 and all(map(PLAIN_WORD.match, lines)):  # a line break between words is a unit of its own
            return self._piece(lines[0], gap) + b"".join([self.line_break + self._piece(x, "") for x in lines[1:]])
        return self._exact(f" {piece}" if gap else piece)

    def _word(self, word: str) -> bytes:
        """Ids of what the tokenizer treats as one word."""
        ids = self.cached.get(word)
        if ids is None:
            named = (word if self.spaces_count else word.lower()).translate(self.byte_names)
            ids = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(named)])
            if len(word) <= 64:
                self.cached[word] = ids
        return ids

    def _exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def join_pieces(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
    """Ids of texts from those of their distinct space-delimited pieces, which ``encode`` gives."""
    split = pc.split_pattern(texts, " ")
    pieces = split.flatten().dictionary_encode()
    ids = pa.array(encode(pieces.dictionary.to_pylist()), pa.binary()).take(pieces.indices)
    lists = pa.ListArray.from_arrays(_offsets(split), ids, mask=split.is_null() if split.null_count else None)
    return pc.binary_join(lists, b"")


def _offsets(lists: pa.Array) -> pa.Array:
    """Offsets into ``lists.flatten()``, which skips what null lists cover."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


@cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return TextEncoder(path)
