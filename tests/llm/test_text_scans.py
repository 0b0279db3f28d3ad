"""Secrets, personal data, quality and decontamination against plain versions of their rules.

All passwords, keys, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, personal_data, quality, secrets

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "x" * 300_000), (None, "a b c")]


def documents(spark, rows):
    """Rows with a column whose name clashes with what the operators add."""
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_words string")


SECRETS = [
    (10, 'é😀 token: token: abcdef, Token = "abcdefgh" password=x secret=secret=12'),
    (11, "AKIA" + "A1" * 9 + " deadbeef " + "a" * 24 + "b0" * 20 + " AKIASHORT"),
    (12, "new aZ3kP9xQ7LmN2vB8tR4wY6cD but 550e8400-e29b-41d4-a716-446655440000 and internationalization2"),
]


def test_secret_positions_match_plain_patterns(spark):
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    shapes = [(f"(?i:{assigned})", lambda m: len(m[2]) >= 6), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
              (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    rows = ODD + SECRETS
    got = {(r.doc_id, r.base_sha256) for r in secrets.find_secrets(documents(spark, rows)).collect()}
    expected = set()
    for doc_id, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (shape, holds) in enumerate(shapes)
                       for m in re.finditer(shape, text or "", re.ASCII) if holds(m))
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        expected.add((doc_id, hashlib.sha256(listed.encode()).hexdigest()))
    assert got == expected


def test_entropy_finds_random_strings_only_and_masking_keeps_the_rest(spark):
    docs = documents(spark, ODD + SECRETS)
    spans = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert spans[12] == "entropy:4:28"
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[12].startswith("new [SECRET] but 550e8400-") and texts[5] == "x" * 300_000 and texts[1] is None


def test_secrets_that_begin_or_overlap_others_are_masked_whole(spark):
    docs = documents(spark, [(1, "é😀 password=hunter2, password=hunter2024; end"),
                             (2, "AKIA" + "Q7" * 8 + "TOKEN=abcdefgh, token=abcdef token=abcdef.")])
    texts = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert texts == {1: "é😀 [SECRET], [SECRET]; end", 2: "[SECRET], [SECRET] [SECRET]"}


def test_texts_full_of_secrets_take_seconds(spark):
    # made up for the test: a megabyte of hashes, and passwords with an overlap in every block of matches
    hashes = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(25_000)]
    words = [f"é token=abcdef{i}, {'0123456789abcdef0123456api_key=abcdefgh' if i % 50 == 0 else 'x'}" for i in range(300)]
    docs = spark.createDataFrame([(1, " ".join(hashes)), (2, " ".join(words))], "doc_id long, text string")
    begun = time.monotonic()
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert time.monotonic() - begun < 60
    assert found[1].n_hex == 25_000 and found[1].spans.endswith(f"hex:{24_999 * 41}:{25_000 * 41 - 1}")
    assert masked[1] == " ".join(["[SECRET]"] * 25_000)
    assert found[2].n_assign == 306
    assert masked[2] == " ".join(f"é [SECRET], {'[SECRET]' if i % 50 == 0 else 'x'}" for i in range(300))


def test_random_keys_of_every_alphabet_are_found_and_names_are_not(spark):
    rnd = random.Random(11)
    small, capital, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [small + digits, capital + digits, small + capital, small + capital + digits]
    keys = ["".join(rnd.choices(a, k=20)) for a in alphabets for _ in range(500)]
    names = ["internationalization2", "Donaudampfschifffahrtsgesellschaft", "firstNameAndLastNameOfPerson",
             "/wiki/Main/SomeLongArticleName"]
    found = secrets.find_secrets(documents(spark, enumerate(keys + names))).where("spans != ''")
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert len(ids) >= 0.99 * len(keys) and max(ids) < len(keys)
    assert all(sum(k * 500 <= i < k * 500 + 500 for i in ids) >= 490 for k in range(len(alphabets)))


def test_window_entropy_equals_the_definition(spark):
    from collections import Counter
    from math import log2
    rnd = random.Random(3)
    values = ["".join(rnd.choices("abcXYZ019_", k=rnd.randint(20, 60))) for _ in range(40)]

    def most(value):
        windows = [Counter(value[i:i + 20]) for i in range(len(value) - 19)]
        return max(-sum(c / 20 * log2(c / 20) for c in w.values()) for w in windows)

    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.most_bits(F.col("v")).alias("b"))
    assert {r.v: r.b for r in df.collect()} == pytest.approx({v: most(v) for v in values})


def test_plain_personal_data_matches_the_patterns():
    shapes = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
              r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match.split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                or kind == 3 and 10 <= len(digits) <= 15)

    rnd = random.Random(4)
    parts = ["@", "a", ".", "-", "1", "25", "300", " ", "+", "(", "b@c.d", "1.2.3.4", "+1 (234) 555-6789", "4" + "1" * 15]
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 12)))
        expected = sorted((m.start(), k, m.end()) for k, shape in enumerate(shapes)
                          for m in re.finditer(shape, text) if holds(k, m[0]))
        assert personal_data.plain_spans(text) == expected, text


@pytest.mark.parametrize("text, kind, found", [
    ("write john dot doe at example dot com now", "email", "john dot doe at example dot com"),
    ("j.doe (at) mail [dot] example.org!", "email", "j.doe (at) mail [dot] example.org"),
    ("mail jоhn@exаmple.com", "email", "jоhn@exаmple.com"),  # Cyrillic letters
    ("call five five five zero one two three four five six", "phone", "five five five zero one two three four five six"),
    ("call plus 49 171 2345678", "phone", "plus 49 171 2345678"),
    ("call zero one seven one 2345678 now", "phone", "zero one seven one 2345678"),
    ("call 0171 23 four 5678", "phone", "0171 23 four 5678"), ("SİX 234 567 8901", "phone", "SİX 234 567 8901"),
    ("look at example.com", None, None), ("un un un un un un un un un un un", None, None), ("", None, None)])
def test_disguised_personal_data(text, kind, found):
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] == ([(kind, found)] if kind else [])


def test_many_numbers_beside_a_disguise_take_seconds():
    text = "+1 202 555 0123; " * 60_000 + "joe (at) example dot org"  # made up for the test
    begun = time.monotonic()
    plain = personal_data.plain_spans(text)
    hidden = personal_data.disguised_spans(text, plain)
    assert len(plain) == 60_000 and [text[a:b] for a, _, b in hidden] == ["joe (at) example dot org"]
    assert time.monotonic() - begun < 30


def test_no_text_with_a_disguise_skips_the_rewriting(monkeypatch):
    rnd = random.Random(12)
    parts = ["one", "Fünf", "un", "plus", "23", "4567", "89012345", " ", " ", " ", "-", ".", "(", "\"", ",", "a", "@", "dot", "at"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(3, 16))) for _ in range(30_000)]
    quick = [personal_data.disguised_spans(t, personal_data.plain_spans(t)) for t in texts]
    monkeypatch.setattr(personal_data, "may_be_disguised", lambda text: True)
    assert quick == [personal_data.disguised_spans(t, personal_data.plain_spans(t)) for t in texts]
    assert sum(map(bool, quick)) > 100


def test_personal_data_of_odd_rows(spark):
    rows = personal_data.find_personal_data(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and all(r.spans == "" and r.n_email == 0 for r in rows)
    assert personal_data.find_personal_data(documents(spark, ODD).limit(0)).collect() == []


def test_word_counts_and_repeats():
    text = "a b c d e\n\n  \na b c d e\nf #1 $\n"
    assert quality.word_counts(text) == {"n_words": 13, "word_chars": 14, "n_symbols": 2, "n_dup_lines": 1,
                                         "n_repeat_words": 10}
    rnd = random.Random(5)
    for _ in range(500):
        words = rnd.choices([b"a", b"b"], k=rnd.randint(0, 20))
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(hit)


def test_quality_on_held_out_labels(spark, data_root):
    """Weights learned from half of the labels separate the other half."""
    folder = str(data_root / "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.assess(docs, labels.where("doc_id % 2 = 0")).where("not base_failed")
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    assert len(rows) > 100 and sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def test_quality_of_odd_rows_and_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality.assess(documents(spark, ODD), labels).collect()
    assert len(rows) == len(ODD) and not any(r.kept for r in rows) and {r.score for r in rows} == {0.0}
    good = documents(spark, [(1, " ".join(map(str, range(12)))), (2, "short")])
    assert [r.doc_id for r in quality.keep_good(good, labels).collect()] == [1]


def covered(found, items, window):
    """Every item window at every place, one by one."""
    hit, ids = set(), set()
    for k, item in enumerate(items):
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(found) - size + 1):
                if found[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(k)
    return hit, ids


def test_automaton_finds_what_comparing_finds():
    rnd = random.Random(6)
    for _ in range(1500):
        letters = [b"a", b"b", b"c"][:rnd.randint(1, 3)]
        items = [rnd.choices(letters, k=rnd.randint(0, 9)) for _ in range(rnd.randint(1, 5))]
        found = rnd.choices([*letters, b"z"], k=rnd.randint(0, 25))
        window = rnd.randint(2, 5)
        spans, ids = decontamination.ItemAutomaton([(str(k), i) for k, i in enumerate(items)], window).find(found)
        assert ({p for a, b in spans for p in range(a, b)}, ids) == covered(found, items, window)


def test_decontamination_in_blocks_and_of_odd_rows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "!")], "item_id long, text string")
    docs = documents(spark, [*ODD, (20, f"Before. {item.upper()}! And a short, item with much more text behind it, "
                                        "so that most of this document is its own and it stays after all that")])
    for block_words in (1, 1000):
        marked = {r.doc_id: r for r in decontamination.mark_hits(docs, items, block_words=block_words).collect()}
        assert marked[20].hit_items == ["1", "2"] and [tuple(s) for s in marked[20].hit_spans] == [(1, 12), (14, 16)]
        assert not marked[5].hit_spans and marked[1].n_words == 0
    cleaned = decontamination.remove_contamination(docs, items)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert cleaned.where("doc_id = 20").first().text.startswith("Before. ! And a  with much more")
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0
