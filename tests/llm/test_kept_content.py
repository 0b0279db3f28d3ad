"""Operators leave alone what is not theirs: ids, columns, ordinary paths and whole articles."""

import time

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, main_text, packing, secrets, token_files
from marquee.llm.jobs import tokenizer_file
from marquee.session import work_dir

LARGE = 2 ** 60 + 1
PASSAGE = "one two three four five six seven eight nine ten eleven"


@pytest.fixture
def docs(spark):
    """A null doc_id beside one that a float can't hold, and columns named like those that operators add."""
    rows = [(None, "some plain words", "a", 7), (LARGE, f"before {PASSAGE} " + "after " * 20, "b", 8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, hit_spans int").coalesce(1)


def test_decontamination_keeps_ids_and_columns(spark, docs):
    items = spark.createDataFrame([("q1", PASSAGE), (None, PASSAGE)], "item_id string, text string")
    cut = {r.doc_id: r for r in decontamination.remove_contamination(docs, items).collect()}
    assert set(cut) == {None, LARGE} and (cut[LARGE].n_words, cut[LARGE].hit_spans) == ("b", 8)
    assert cut[None].text == "some plain words" and "seven" not in cut[LARGE].text
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (found[LARGE].n_hit, found[LARGE].n_items, found[None].n_hit) == (11, 1, 0)


def test_packing_and_token_files_keep_ids(spark, docs):
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    assert {r.doc_id for r in packed.collect()} == {None, LARGE}
    folder = work_dir(spark, "kept-ids")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    assert {r.doc_id for r in token_files.token_digests(token_files.read_index(spark, folder), folder).collect()} == {None, LARGE}


def test_paths_are_no_secrets_and_long_ones_are_read(spark):
    texts = ["/articles/2024/05/politics/Report-about-SocialHistory", "see /static/js/main/AppRouter/2023-10 there", "ab/12/" * 170_000]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.spans for r in found.collect()} == {""}
    # a random string made up for the test
    key = spark.createDataFrame([(1, "x qT7/fK2+mZ9wLx4RbV8sNc1Y y")], "doc_id int, text string")
    assert secrets.find_secrets(key).select(F.col("spans") != "").first()[0]


@pytest.mark.parametrize("part", ['<h2 id="related-work">Kept</h2>', '<section id="social-history"><p>Kept</p></section>',
                                  '<p class="share-price">Kept</p>', '<pre>x <span class="hljs-comment">Kept</span></pre>'])
def test_articles_keep_parts_with_telling_names(part):
    page = f"<body><nav>menu</nav><article><h1>Title</h1>{part}<p>{'word ' * 60}</p></article></body>"
    assert "Kept" in main_text.main_text(page)


@pytest.mark.parametrize("part", ['<div id="comments">Gone</div>', '<div class="comment-list open">Gone</div>',
                                  '<section class="related-posts">Gone</section>', '<div class="social-share">Gone</div>'])
def test_articles_lose_comments_and_adverts(part):
    page = f"<body><article><h1>Title</h1><p>{'word ' * 60}</p>{part}</article></body>"
    assert "Gone" not in main_text.main_text(page)


def test_deeply_nested_pages_take_seconds():
    start = time.process_time()
    main_text.main_text("<div>" * 200_000 + "text")
    assert time.process_time() - start < 60
