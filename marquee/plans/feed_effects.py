"""What each delivery of the feed does to the facts, found in one pass over all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from marquee.plans.history import VERSION_COLUMNS
from marquee.plans.incremental import NATURAL_KEY, facts_with_key, upsert_feed
from marquee.plans.star import Star, clean_loader_rows, parse_measures, with_member_names
from marquee.session import written_copy
from marquee.sources.warehouse import Warehouse

AUDIT_TABLE = "feed_upsert_audit"
AUDIT_SCHEMA = StructType([StructField("batch_no", IntegerType()), *[
    StructField(c, LongType()) for c in ("feed_rows", "inserted", "updated", "unchanged")]])
_FACT_COLUMNS = ("genre_name", "rating_code", "country_name", "company_name", "writer", "star", "score", "votes", "budget",
                 "gross", "runtime")


def feed_effects(star: Star, feed: DataFrame) -> DataFrame:
    """Per delivery batch: its feed rows, and the facts that it inserts, updates and leaves unchanged.

    The batches take effect in their order on a star that no feed has changed
    yet.  After each batch a movie has the values of its latest revision so far,
    so one running maximum per movie, over at most one row per batch, replays
    the whole feed; only a movie's first batch is compared with the facts.
    Only facts that the feed is about look up their members.
    """
    cleaned = clean_loader_rows(feed, "feed_row", keep=("batch_no", "updated_at"))
    facts = written_copy(facts_with_key(star, cleaned.select(*NATURAL_KEY).distinct()), "touched-facts")
    touched = Star({**star.tables, "fact_movies": facts})
    key = [F.coalesce(c, F.lit("")).alias(c) for c in NATURAL_KEY]  # cleaned text is never empty
    revisions = parse_measures(cleaned)
    latest = F.max(F.struct("updated_at", "batch_no", "feed_row", F.struct(*VERSION_COLUMNS).alias("v")))
    so_far = Window.partitionBy(*NATURAL_KEY).orderBy("batch_no")
    steps = (revisions.groupBy(*key, "batch_no").agg(latest.alias("latest"))
             .withColumn("v", F.max("latest").over(so_far)["v"])
             .withColumns({"before": F.lag("v").over(so_far), "step": F.row_number().over(so_far)})
             .select(*NATURAL_KEY, "batch_no", "v", "before", "step"))
    first = steps.where("step = 1").select(*NATURAL_KEY, "v")

    wide = with_member_names(touched)
    facts = wide.select(*[F.coalesce(wide[c], F.lit("")).alias(k) for c, k in
                          zip(("movie_name", "director", "release_label"), NATURAL_KEY)],
                        F.struct(*[F.col(c).alias(v) for c, v in zip(_FACT_COLUMNS, VERSION_COLUMNS)]).alias("fact"))
    known = facts.join(first, [*NATURAL_KEY]).groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(~F.col("fact").eqNullSafe(F.col("v"))).alias("differing"))

    counted = steps.join(known, [*NATURAL_KEY], "left")
    is_first, facts_of = F.col("step") == 1, F.coalesce("facts", F.lit(1))
    updated = F.when(is_first, F.coalesce("differing", F.lit(0))).when(F.col("v").eqNullSafe(F.col("before")), 0).otherwise(facts_of)
    inserted = F.when(is_first & F.col("facts").isNull(), 1).otherwise(0)
    effects = counted.select("batch_no", inserted.alias("inserted"), updated.alias("updated"),
                             (facts_of - inserted - updated).alias("unchanged"))
    rows = feed.select("batch_no", "feed_row").distinct().groupBy("batch_no").agg(F.count(F.lit(1)).alias("feed_rows"))
    return rows.join(effects.groupBy("batch_no").agg(*[F.sum(c).alias(c) for c in ("inserted", "updated", "unchanged")]),
                     "batch_no").select(*AUDIT_SCHEMA.fieldNames())


def audited_upsert(warehouse: Warehouse, feed: DataFrame, run_id: str) -> DataFrame:
    """Upsert the feed and record what each of its batches did, in one commit; returns the records.

    The counts are written into the same run as the facts: they become visible
    together, once, and a restart after a stop writes both anew.
    """
    warehouse.schemas[AUDIT_TABLE] = AUDIT_SCHEMA
    warehouse.create_tables([AUDIT_TABLE])
    if not warehouse.is_committed(run_id):
        warehouse.append(AUDIT_TABLE, feed_effects(warehouse.star(), feed), run_id)
        upsert_feed(warehouse, feed, run_id)
    return warehouse.read(AUDIT_TABLE)
