"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that the
next one works on, with the same columns; the last one returns the packed
pieces.  ``run`` writes each result as Parquet below the shared checkpoint
folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, jobs, near_duplicates, packing, quality, secrets
from marquee.llm.tables import saved
from marquee.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the counting rules or read unlike trusted text."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that mostly consist of them."""
    return _counted(decontamination.remove_contamination(docs, read_table(spark, data_dir, "benchmark")))


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets; every document stays."""
    return _counted(secrets.mask_secrets(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 4096 ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


def _counted(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_scan),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
