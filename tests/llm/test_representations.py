"""Whitening, fingerprints and tokenizer alignment against plain versions of each."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import alignment, fingerprints, whitening

# ---------------------------------------------------------------------- whitening


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")


def test_whitening_equals_numpys(spark):
    chance = np.random.default_rng(5)
    cloud = (chance.normal(size=(80, 6)) @ chance.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(cloud + cloud[:7])] + [(None, v, None) for v in odd]
    got = whitening.whiten(vectors(spark, rows), components=4).toPandas()
    x = np.floor(np.array(cloud + cloud[:7]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, components = values[::-1], components[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ components[:, :4] / np.sqrt(values[:4])
    found = got.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(-1, 4)
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-9)
    assert set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-12
    assert np.allclose(got["explained"][:4], values[:4] / values.sum())
    sums = [int(s) for s in fit.sum(axis=0)]
    first = got[got["component"] == 1].set_index("vec_id")["deviation"]
    assert all(first[i] == sum((len(fit) * int(c) - s) ** 2 for c, s in zip(row, sums)) for i, row in enumerate(x))


def test_equal_variances_get_orthogonal_components_and_flat_ones_none(spark):
    corners = [[a, b, 0.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    got = whitening.whiten(vectors(spark, [(i, v, "") for i, v in enumerate(corners)]))
    assert got.count() == 8 and got.agg(F.max("identity_error")).first()[0] < 1e-12
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")])).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0


def test_polynomial_and_roots_of_a_known_matrix(spark):
    # eigenvalues 0, 3, 3 and 12, turned by an orthogonal integer matrix of length 2
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = (turn @ np.diag([0, 3, 3, 12]) @ turn.T).tolist()
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -12 * 12 * 48, 12 * 12 + 2 * 12 * 48, -72, 1]
    roots = whitening.largest_roots(polynomial, 72, 4)
    assert [(root / 2 ** whitening.BITS, times) for root, times in roots] == [(48, 1), (12, 2)]


# ------------------------------------------------------------------- fingerprints


def plain_fingerprint(text, codes, gram=fingerprints.GRAM, window=fingerprints.WINDOW):
    words = [codes[w] for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    hashes = []
    for i in range(max(1, len(words) - gram + 1) if words else 0):
        value = 0
        for code in words[i:i + gram]:
            value = (value * fingerprints.BASE + code) % fingerprints.PRIME
        hashes.append(value)
    found = []
    for i in range(max(1, len(hashes) - window + 1) if hashes else 0):
        part = hashes[i:i + window]
        mark = (min(part), i + max(j for j, h in enumerate(part) if h == min(part)))
        if mark not in found:
            found.append(mark)
    return ",".join(f"{h}:{i}" for h, i in found)


def test_fingerprints_equal_the_plain_method(spark):
    chance = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in chance.integers(0, 9, size)) for size in (1, 4, 5, 12, 13, 90, 700)]
    texts += ["", None, " \t\n", "a a a a a a a a a a a a a a a a a a a a a a", "ein Wort mit Übergröße 😀 " * 9]
    rows = [(2 ** 60 + i, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, marks int")
    words = {w for t in texts if t for w in re.split(r"[\x20\x09-\x0D]+", t) if w}
    coded = spark.createDataFrame([(w,) for w in words], "w string").select("w", F.pmod(F.xxhash64("w"), F.lit(fingerprints.PRIME)))
    codes = dict(map(tuple, coded.collect()))
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(found) == len(texts)

    def hashes(text):
        return {m.split(":")[0] for m in plain_fingerprint(text, codes).split(",")} - {""}

    for i, text in enumerate(texts):
        row, text, after = found[2 ** 60 + i], text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == plain_fingerprint(text, codes)
        a, b = hashes(text), hashes(after)
        assert row["near_next"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_shared_words_leave_a_shared_mark(spark):
    chance = np.random.default_rng(4)
    run = [f"s{n}" for n in chance.integers(0, 10 ** 6, fingerprints.GRAM + fingerprints.WINDOW - 1)]
    texts = [" ".join([*(f"{i}x{j}" for j in range(i % 50)), *run, *(f"{i}y{j}" for j in range(40 - i))]) for i in range(40)]
    marked = spark.createDataFrame([(t,) for t in texts], "text string").select(
        F.explode(F.transform(fingerprints.marks(F.col("text")), lambda m: F.shiftright(m, 31))).alias("hash"))
    assert marked.groupBy("hash").count().agg(F.max("count")).first()[0] == len(texts)


def test_fingerprints_of_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert fingerprints.compare_with_edits(spark.createDataFrame([], schema)).count() == 0
    alone = fingerprints.compare_with_edits(spark.createDataFrame([(7, "one two three")], schema)).first()
    assert alone["near_next"] == 1.0
    repeated = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "d")], schema)
    assert fingerprints.compare_with_edits(repeated).count() == 5


# ---------------------------------------------------------------------- alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(text, first, second, model):
    """Groups as text, and linked id pairs, from the tokens' byte ranges."""
    whole, tokens = (" " + text).encode(), []
    for encoding, spell in ((first.encode(" " + text, add_special_tokens=False).ids, lambda i: model.a.tokens[i]),
                            (second.encode(text), lambda i: model.b.tokens[i])):
        at, spans = 0, []
        for i in encoding:
            spans.append((at, at + len(spell(i)), i))
            at += len(spell(i))
        if not text or b"".join(map(spell, encoding)) != whole:
            return "", []
        tokens.append(spans)
    a, b = tokens
    cuts = [0, *sorted({end for _, end, _ in a} & {end for _, end, _ in b})]
    groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in (a, b))
              for low, high in zip(cuts, cuts[1:])]
    return ";".join(groups), [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]


def test_alignment_equals_comparing_all_byte_ranges(spark):
    texts = ["plain words, and more words.", "<|endoftext|> </s> <0x41>", "  two  spaces\n\nand lines\t", "日本語 é😀 x", "▁ taken",
             "\x00 zero", " ", "\n", "", None, "don't stop", "word " * 60 + "y" * 300, "plain words, and more words."]
    docs = spark.createDataFrame([(i if i != 4 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, groups string")
    aligned = alignment.align_texts(docs.coalesce(1), BYTES, PIECES).withColumn("row", F.monotonically_increasing_id())
    found = aligned.orderBy("row").collect()
    support = {r["row"]: r for r in alignment.link_support(aligned, "row").collect()}
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    plain = [plain_alignment(t or "", first, second, alignment.aligner(BYTES, PIECES)) for t in texts]
    counts = Counter(pair for _, links in plain for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for row, (groups, links) in zip(found, plain, strict=True):
        assert row["groups"] == groups and row["n_links"] == len(links)
        if links:
            assert support[row["row"]]["count_sum"] == sum(counts[p] for p in links)
            assert support[row["row"]]["n_best"] == sum(counts[p] == most[p[0]] for p in links)
        else:
            assert row["row"] not in support and row["n_a"] == 0


def test_rare_links_are_counted_like_frequent_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"common words and number {i}") for i in range(30)], "doc_id bigint, text string")
    aligned = alignment.align_texts(docs, BYTES, PIECES).persist()
    whole = sorted(alignment.link_support(aligned).collect())
    monkeypatch.setattr(alignment, "HOT_PAIRS", 3)
    assert sorted(alignment.link_support(aligned).collect()) == whole
