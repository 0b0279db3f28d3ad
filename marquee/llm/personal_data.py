"""Personal data in texts, plain and disguised, with exact source positions.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text itself.  Then a transducer rewrites the text: characters that look like
Latin letters or digits become these, spelled digits become digits, and "at"
and "dot" in their usual disguises become signs.  It remembers where each
piece came from, so identifiers found in the rewritten text are reported at
their place in the source.
"""

from __future__ import annotations

import hashlib
import re
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from marquee.llm.tables import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end (exclusive)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Spelled digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "null", "zéro", "cero"), ("one", "eins", "un", "uno"), ("two", "zwei", "deux", "dos"),
    ("three", "drei", "trois", "tres"), ("four", "vier", "quatre", "cuatro"), ("five", "fünf", "cinq", "cinco"),
    ("six", "sechs", "seis"), ("seven", "sieben", "sept", "siete"), ("eight", "acht", "huit", "ocho"),
    ("nine", "neun", "neuf", "nueve"))
#: Cyrillic and Greek letters, and the Latin ones that they look like.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХІЈЅаеорсухіјѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
                      "ABEKMHOPCTYXIJSaeopcyxijsdqwhABEZHIKMNOPTYXovp"))

_DIGIT_OF = {word: str(d) for d, words in enumerate(DIGIT_WORDS) for word in words}
_WORD = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
_DOT = r"(?: ?[\[({<] ?(?:dot|punkt|point|punto|\.) ?[\])}>] ?| (?:dot|punkt|point|punto) )"
_AT = "at|arroba|arobase"
_DISGUISE = re.compile(
    rf"(?P<dot>{_DOT})|(?P<at> ?[\[({{<] ?(?:{_AT}|@) ?[\])}}>] ?| (?:{_AT}) (?=[a-z0-9-]+{_DOT})| @ ?|(?<=[a-z0-9])@ )"
    rf"|(?P<digit>(?<!\w)(?:{_WORD})(?!\w))|(?P<plus>(?<!\w)plus (?=[0-9]|(?:{_WORD})(?!\w)))"
    r"|(?P<hidden>[­​-‏⁠﻿]+)", re.IGNORECASE)
#: A text without any of these, without a spelled digit beside another digit and without characters of other scripts
#: has no disguise.
_CUES = (*(f"{left}{gap}{word}" for left in "[({<" for gap in ("", " ") for word in ("at", "arroba", "arobase", "@")),
         *(f"{left}{gap}{word}" for left in "[({<" for gap in ("", " ") for word in ("dot", "punkt", "point", "punto", ".")),
         " dot ", " punkt ", " point ", " punto ", " @", "@ ")
_OTHER_SCRIPT = re.compile("[İıſ­Ͱ-῿​-‏⁠꘠-꯹﻿-～\U00010000-\U0001FBF9]")


_TOKEN = re.compile(r"\w+")
_SPELLED = frozenset(_DIGIT_OF) | {"plus"}


def may_be_disguised(text: str) -> bool:
    """A fast test that lets most texts skip the rewriting, but none in which it would find something."""
    low = text.lower()
    return (any(cue in low for cue in _CUES) or not text.isascii() and _OTHER_SCRIPT.search(text) is not None
            or _has_spelled_number(low))


def _has_spelled_number(low: str) -> bool:
    """Whether a spelled digit or "plus" stands beside another digit, spelled or written, or may be part of an address."""
    found = _TOKEN.findall(low)
    spelled = bytes(map(_SPELLED.__contains__, found))
    at = spelled.find(1)
    while at >= 0:
        if (spelled[at + 1:at + 2] == b"\1" or at and found[at - 1][-1].isdigit()
                or at + 1 < len(found) and found[at + 1][0].isdigit() or "@" in low and not found[at].isascii()):
            return True
        at = spelled.find(1, at + 1)
    return False


def _digit(word: str) -> str:
    """The digit that a word spells, in any letter case (that of dotless i and long s included)."""
    return _DIGIT_OF[word.lower().translate({0x131: "i", 0x17F: "s", 0x307: None})]


def _character_table() -> dict[int, str]:
    """One character for one: look-alikes, full-width forms and the digits of all scripts."""
    digits = {c: str(d) for c in range(0x660, min(0x1FBFA, sys.maxunicode))
              if (d := unicodedata.decimal(chr(c), None)) is not None}
    wide = {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    return {ord(k): v for k, v in LOOKALIKES.items()} | digits | wide


_CHARACTERS = _character_table()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ signs: linear, whatever stands around them."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            done = domain.end()
            yield start, 0, done
        else:
            done = max(done, start)
        sign = text.find("@", max(sign + 1, done))


def plain_spans(text: str) -> list[Span]:
    """Identifiers that stand in the text as they are."""
    found = list(emails(text))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


class Rewritten:
    """A text without disguises, and the way back to the source."""

    def __init__(self, text: str):
        folded = text.translate(_CHARACTERS)
        self.source, self.folded = text, folded
        parts, size, done = [], 0, 0
        self.at, self.pieces = [0], [(0, 0, False)]  # where pieces begin; their source start, end, whether replaced

        def add(piece: str, start: int, end: int, replaced: bool) -> None:
            nonlocal size
            if piece:
                parts.append(piece)
                self.at.append(size)
                self.pieces.append((start, end, replaced))
                size += len(piece)

        for m in _DISGUISE.finditer(folded):
            add(folded[done:m.start()], done, m.start(), False)
            sign = {"dot": ".", "at": "@", "plus": "+", "hidden": ""}.get(m.lastgroup)
            add(_digit(m[0]) if sign is None else sign, m.start(), m.end(), True)
            done = m.end()
        add(folded[done:], done, len(folded), False)
        self.text = "".join(parts)

    def origin(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source span of a span of the rewritten text, and whether anything in it was disguised."""
        a, b = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first, last = self.pieces[a], self.pieces[b]
        begin = first[0] if first[2] else first[0] + start - self.at[a]
        stop = last[1] if last[2] else last[0] + end - self.at[b]
        changed = any(p[2] for p in self.pieces[a:b + 1]) or self.source[begin:stop] != self.text[start:end]
        return begin, stop, changed


def touching(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a stretch of text, from start to end, shares a character with any of the sorted spans."""
    starts = [start for start, _, _ in spans]
    furthest = list(accumulate((end for _, _, end in spans), max))

    def touches(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return touches


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show in the rewritten text and touch no plain one."""
    if not may_be_disguised(text):
        return []
    new = Rewritten(text)
    found = plain_spans(new.text)
    in_found, in_plain = touching(found), touching(plain)
    # a disguised number without a plus sign is a phone number when it has the length of one; counting words are not
    found += [(m.start(), 3, m.end()) for m in _NUMBER.finditer(new.text)
              if 10 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 15 and len(set(digits)) > 2
              and not in_found(m.start(), m.end())]
    out = []
    for start, kind, end in sorted(found):
        begin, stop, changed = new.origin(start, end)
        if changed and not in_plain(begin, stop):
            out.append((begin, kind, stop))
    return out


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end, by start, then kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text (doc_id, text); positions count code points, ends are exclusive.

    Returns per row: doc_id; n_email, n_ip, n_card and n_phone, the plain
    ones; base_sha256, the digest of their list; spans, the list of all, the
    disguised ones included.  A null or empty text has none.
    """

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        plain = list(map(plain_spans, texts))
        counts = {f"n_{name}": [sum(s[1] == k for s in spans) for spans in plain] for k, name in enumerate(KINDS)}
        return {"doc_id": ids, **counts,
                "base_sha256": [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in plain],
                "spans": [listed(spans + disguised_spans(t, spans)) for t, spans in zip(texts, plain)]}

    return map_texts(docs, "doc_id", "text", "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                             "base_sha256 string, spans string", run)
