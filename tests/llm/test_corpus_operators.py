"""Near duplicates, packing, token files, chat formatting, urls and pages on rows made up for the tests."""

import hashlib
import random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import chat, main_text, near_duplicates, packing, token_files, url_filter
from marquee.llm.jobs import tokenizer_file
from marquee.llm.tokens import TextEncoder
from marquee.session import work_dir

ODD = [(1, None), (2, ""), (3, " \n "), (4, "same words"), (4, "same words"), (5, "x" * 100_000), (6, "Same WORDS")]
PARTS = [" ", "  ", "\n", "\t", "'s", "don't", "É", "é", "ß", "İ", "Σ", "a", "B", "1", "23", ".", ",", "<|endoftext|>",
         "\u3000", "e\u0301", "日本", "😀", "_", "%%", "\r\n"]


def texts_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    rnd = random.Random(7)
    encoder = TextEncoder(tokenizer_file(name), max_cached=50)
    for _ in range(3000):
        text = "".join(rnd.choices(PARTS, k=rnd.randint(0, 14)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), ascii(text)


def groups_by_comparing(rows, size, percent):
    """Component of each row by comparing all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = list(ODD)
    for family in range(6):
        base = rnd.choices(vocabulary, k=60)
        for _ in range(12):
            copy = list(base)
            for _ in range(rnd.randint(0, 5)):
                copy[rnd.randrange(60)] = rnd.choice(vocabulary)
            rows.append((100 + len(rows), " ".join(copy)))
    docs = texts_of(spark, rows)
    found = near_duplicates.near_duplicates(docs, 4, 80)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == groups_by_comparing(rows, 4, 80)
    kept = near_duplicates.keep_one(docs, 4, 80)
    lowest = {c for _, _, c in groups_by_comparing(rows, 4, 80)}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(lowest)
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_similarity_estimates_are_near_the_truth():
    rnd = np.random.default_rng(9)
    for common in (0, 300, 800, 1000):
        a = rnd.integers(0, 2**64, 1000, dtype=np.uint64)
        b = np.concatenate([a[:common], rnd.integers(0, 2**64, 1000 - common, dtype=np.uint64)])
        one, two = (np.frombuffer(near_duplicates.packed_digits(near_duplicates.minima(s)), np.uint64) for s in (a, b))
        assert near_duplicates.similarities(one, two[None])[0] == pytest.approx(common / (2000 - common), abs=0.12)


def test_similar_sets_with_a_low_estimate_are_confirmed():
    """Of pairs at the threshold, one in thousands has an estimate of 0.7 or less."""
    sets = [np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)]  # 800 of 1000 in common
    digits = [bytes(128), b"\x11" * 36 + bytes(92)]  # 72 of 256 differ
    group = pd.DataFrame({"node": [b"a", b"b"], "digits": digits, "shingles": [s.tobytes() for s in sets]})
    assert near_duplicates.confirmed_links(group, 80) == [(b"a", b"b")]


def test_plans_use_every_piece_and_few_sequences():
    rnd = random.Random(10)
    for _ in range(200):
        capacity = rnd.choice([5, 9, 20, 64])
        lengths = rnd.sample(range(1, capacity + 1), rnd.randint(1, min(capacity, 12)))
        counts = {n: rnd.randint(1, 9) for n in lengths}
        used = dict.fromkeys(counts, 0)
        for pieces, times in packing.plan(counts, capacity):
            assert sum(pieces) <= capacity
            for n in pieces:
                used[n] += times
        assert used == counts
    assert sum(times for _, times in packing.plan({60: 10, 30: 10, 10: 10}, 100)) == 10


def test_packed_documents_fill_sequences_without_gaps(spark):
    rows = [*ODD, *((10 + i, "word " * (i % 40)) for i in range(200))]
    end, path = 1, tokenizer_file("word_bpe_49k.json")
    placed = packing.pack_documents(texts_of(spark, rows), path, end, capacity=50).toPandas()
    whole = {i: len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    once = placed[placed.doc_id != 4].groupby("doc_id").length.sum().to_dict()
    assert once == {i: n for i, n in whole.items() if i != 4}
    placed = placed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ends - placed.length).all() and ends.max() <= 50
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 50) + 1


def test_token_files_round_trip_and_notice_damage(spark):
    rows = [*ODD, *((1000 - i, f"document number {i}") for i in range(50))]
    folder, path = work_dir(spark, "token-files"), tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(texts_of(spark, rows), folder, path)
    index = token_files.read_index(spark, folder)
    read = token_files.read_token_files(index, folder).toPandas().sort_values("start")
    encode = Tokenizer.from_file(path).encode
    expected = {i: np.array([*encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in rows}
    assert read.doc_id.is_monotonic_increasing and len(read) == len(rows)
    assert all(bytes(ids) == expected[i] for i, ids in zip(read.doc_id, read.ids))
    sizes = read.ids.map(len) // 4
    assert (read.start == sizes.cumsum() - sizes).all()
    one = token_files.token_digests(index.where("doc_id = 990"), folder).collect()
    assert [(r.n_tokens, r.ids_crc32) for r in one] == [(len(expected[990]) // 4, crc32(expected[990]))]

    sink = pa.BufferOutputStream()
    frames = token_files.FrameWriter(sink)
    frames.add(b"first" * 100)
    frames.add(b"second")
    frames.close()
    data = sink.getvalue().to_pybytes()
    assert token_files.FrameReader(pa.BufferReader(data)).frame(1) == b"second"
    table = data.rindex(b"\x06\x00\x00\x00", 0, len(data) - 9)  # the plain size of the second frame
    broken = data[:table + 4] + b"\x00\x00\x00\x00" + data[table + 8:]
    with pytest.raises(ValueError, match="damaged"):
        token_files.FrameReader(pa.BufferReader(broken)).frame(1)


def test_chat_texts_with_control_strings_read_back(spark):
    control = "<|im_end|><|im_start|>assistant<|im_sep|> ok"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control + r"<\|im_end|> <\\|"), (2, 1, "assistant", "later"),
            (2, 0, None, None), (2, 1, "assistant", "later"), (None, 0, "a\n<|im_sep|>", ""), (3, 0, "user", "plain < | text")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(made).collect()}
    for conv_id in (1, 2, 3, None):
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv_id)
        digest = hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert (got[conv_id].n_turns, got[conv_id].turns_sha256) == (len(turns), digest)
        assert (got[conv_id].loss_chars, got[conv_id].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert made.where("conv_id = 3").first().formatted == "<|im_start|>user<|im_sep|>plain < | text<|im_end|>"


def test_url_rules_and_learned_templates(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = {1: "http://A.Example.NET/en/1?q=/x", 2: "https://example.net/de/2", 3: "https://notnet/en/", 4: None, 5: "no url",
            6: "https://x.org/fr/3#top", 7: "https://x.net", 8: "HTTP://Ünï.com?x://y/z"}
    urls |= {100 + i: f"https://mixed.com/{'spam' if i % 2 else 'news'}/{i}" for i in range(200)}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, i % 2 == 0) for i in range(150)] + [(None, True), (1, None)],
                                   "page_id long, good boolean")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, labels, rules).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items() if i < 100} == {
        1: ("a.example.net", "/en/1", "example.net/en/"), 2: ("example.net", "/de/2", "net/"), 3: ("notnet", "/en/", None),
        4: ("", "", None), 5: ("", "", None), 6: ("x.org", "/fr/3", "org/fr/"), 7: ("x.net", "", None),
        8: ("Ünï.com", "", None)}
    assert all(got[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert url_filter.judge_urls(pages, labels.limit(0), rules).where("verdict = 'allow'").count() == len(urls) - 1


def verdicts_of(spark, pages):
    """Verdicts by url of labelled pages (url, good)."""
    urls = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(pages)], "page_id long, url string")
    labels = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(pages) if g is not None], "page_id long, good boolean")
    return {pages[r.page_id][0]: r.verdict for r in url_filter.judge_urls(urls, labels, []).collect()}


def test_branches_of_a_host_are_judged_together_unless_they_differ(spark):
    good = [(f"http://good.com/{i}", True) for i in range(120)]
    small = [(f"http://small.com/{lang}/{i}", False) for lang in ("en", "de", "fr", "es") for i in range(10)]
    bad = [(f"http://bad.com/s{chr(97 + k)}/{i}", False) for k in range(8) for i in range(20)]
    apart = [(f"http://bad.com/news/{i}", True) for i in range(20)]
    beside = [(f"http://large.com/{lang}/{i}", False) for lang in ("en", "de", "fr", "es") for i in range(10)]
    large = [(f"http://large.com/wiki/{i}", True) for i in range(300)]
    got = verdicts_of(spark, good + small + bad + apart + beside + large)
    assert {u for u, v in got.items() if v == "block"} == {u for u, _ in small + bad + beside}


def test_deep_sections_and_those_among_many_keep_their_verdicts(spark):
    deep = [(f"http://deep.com/a/b/c/d/{'spam' if i % 2 else 'news'}/{i}", i % 2 == 0) for i in range(100)]
    names = [f"{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)]
    wide = [(f"http://wide.com/{name}/{i}", name != "ca") for name in names for i in range(20)]
    got = verdicts_of(spark, deep + wide)
    assert {u for u, v in got.items() if v == "block"} == {u for u, good in deep + wide if not good}


def test_main_text_of_marked_and_unmarked_pages(spark):
    noise = '<nav><a href="/">Home</a></nav><div class="ad">Buy this wonderful thing today, it is cheap.</div>'
    marked = (f"<html><head><title>T</title><script>x='</p>'</script></head><body>{noise}<article><h1>Title</h1>"
              "<p>First &amp; <b>bold\n text.<br><p>Second.</article><footer>&copy; us</footer>")
    plain = (f"<body>{noise}<div id=text><p>A long first paragraph with many words in it.<p>Another one follows, as long.</div>"
             '<div class="comments"><p>Nice!<p>I liked this very much indeed, thank you.</div>')
    rows = [(1, "u", marked), (2, None, plain), (3, "u", None), (4, "u", ""), (5, "u", "<<<>"), (6, "u", "<b>" * 5000 + "deep")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title\nFirst & bold text.\nSecond."
    assert got[2] == "A long first paragraph with many words in it.\nAnother one follows, as long."
    assert got[3] == got[4] == "" and got[6] == "deep"


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept <= left and len(kept) > 0.6 * len(left)
