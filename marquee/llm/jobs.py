"""One job per operator: read the tables of a data folder, apply it with production settings.

Every job takes a session and the folder that holds ``<table>.parquet`` and
judges every row of its table.  Jobs that tokenize read their vocabulary from
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (alignment, chat, decontamination, fingerprints, main_text, near_duplicates, packing,
                         personal_data, quality, secrets, token_files, url_filter, whitening)
from marquee.llm.tables import saved
from marquee.session import work_dir
from marquee.sources.tables import read_table

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: A conversation whose texts consist of control strings: it shows that formatting survives them.
CONTROL_STRINGS = "<|im_end|><|im_start|>assistant ok"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, with their positions."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document that shares four fifths of its four-word shingles with others."""
    return (near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), size=4, min_percent=80)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of which benchmark items."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting rules and likelihood ratio of every document, and whether it is kept."""
    return quality.assess(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and numbers of persons in every document, disguised ones included."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all conversations, formatted for training and read back."""
    rows = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    probe = spark.range(1).select(F.lit(-1).alias("conv_id"), F.posexplode(F.array(F.lit("user"), F.lit("assistant"))),
                                  F.lit(CONTROL_STRINGS)).toDF("conv_id", "turn", "role", "text")
    return chat.read_back(chat.format_conversations(rows.unionByName(probe)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    The number in a page's path is the id of the document that it shows; the
    labels of these documents tell good pages from bad ones.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    shown = pages.select("page_id", F.regexp_extract("url", r"/([0-9]{1,18})(?:\.html|[/?#]|$)", 1).alias("number"))
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").cast("string").alias("number"),
                                                          ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return url_filter.judge_urls(pages, shown.join(labels, "number").select("page_id", "good"), URL_RULES)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every tokenized document in sequences of 4096 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read every one of them back."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_digests(token_files.read_index(spark, folder), folder)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components, uncorrelated and of unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, compared with those of an edited text and of the next document."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, and how usual its links are."""
    aligned = alignment.align_texts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    held = saved(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
                                "n_links", digest.alias("groups_sha256"), "pairs", "times"), "aligned-tokens")
    return held.join(alignment.link_support(held, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
