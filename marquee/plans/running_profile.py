"""A column profile that grows with each delivery.

Each delivery's own profile is stored once: exact counts, and a sketch of each
column's distinct values.  Counts add up and sketches merge, so the profile of
everything delivered so far comes from the stored profiles alone, in whatever
order the deliveries were profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from marquee.functions import clean_text
from marquee.sources.warehouse import Warehouse

PROFILE_TABLE = "column_profiles"
PROFILE_SCHEMA = StructType([StructField("batch_no", IntegerType()), StructField("column_name", StringType()),
                             StructField("rows", LongType()), StructField("missing", LongType()),
                             StructField("values", BinaryType())])
#: Sketches of 2**14 registers: a standard error below 1 %, and at most 16 KB a column and delivery.
SKETCH_SIZE = 14
FIRST_RUN = "catalogue"


def profile_store(spark, root: str) -> Warehouse:
    """The stored profiles below a folder, created when absent."""
    store = Warehouse(spark, root, {PROFILE_TABLE: PROFILE_SCHEMA})
    store.create_tables()
    return store


def _profiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One profile per batch_no and column, from one aggregation over the rows."""
    cleaned = rows.select("batch_no", *[clean_text(c).alias(f"c{i}") for i, c in enumerate(columns)])
    figures = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(f"c{i}").isNull()).alias("missing"),
                        F.hll_sketch_agg(f"c{i}", SKETCH_SIZE).alias("values")) for i, c in enumerate(columns)]
    return (cleaned.groupBy("batch_no").agg(F.array(*figures).alias("figures"))
            .select("batch_no", F.explode("figures").alias("f")).select("batch_no", "f.*"))


def profile_catalogue(store: Warehouse, rows: DataFrame, columns: Sequence[str]) -> None:
    """Store the profile of the rows that were there before any delivery; once stored, nothing is read."""
    if not store.is_committed(FIRST_RUN):
        first = rows.select(F.lit(None).cast("int").alias("batch_no"), *columns)
        store.append(PROFILE_TABLE, _profiles(first, columns), FIRST_RUN)
        store.commit(FIRST_RUN)


def profile_deliveries(store: Warehouse, feed: DataFrame, columns: Sequence[str]) -> None:
    """Store the profile of each delivery batch that has none yet.

    Only rows of new batches are read.  A record repeated under one feed_row
    counts once; such copies share their batch.  A run that stopped before its
    commit is written anew, so no batch counts twice.
    """
    done = [int(run.removeprefix("batch-")) for run in store.committed_runs() if run.startswith("batch-")]
    new = feed.where(~F.col("batch_no").isin(done)) if done else feed
    profiles = _profiles(new.dropDuplicates(["feed_row"]), columns).withColumn(
        "__run", F.concat(F.lit("batch-"), F.col("batch_no")))
    store.append_runs(PROFILE_TABLE, profiles, "__run")
    batches = sorted(r.batch_no for r in new.select("batch_no").distinct().collect())
    store.commit_in_order([f"batch-{b}" for b in batches])


def running_profile(store: Warehouse) -> DataFrame:
    """Per delivery batch and column: the profile of the catalogue and all batches up to this one."""
    so_far = Window.partitionBy("column_name").orderBy(F.col("batch_no").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = store.read(PROFILE_TABLE).select(
        "batch_no", "column_name", F.sum("rows").over(so_far).alias("rows"), F.sum("missing").over(so_far).alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("values").over(so_far)).alias("distinct_values"))
    return merged.where(F.col("batch_no").isNotNull())
