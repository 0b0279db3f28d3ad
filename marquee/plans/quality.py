"""Data-quality rules evaluated against the star.

Rules come from a small rules table (one row per rule).  Rules on one table
that need only per-row tests (not_null, accepted_values, range) share one
aggregation over that table; unique and relationship rules each take one
aggregation or anti join.  The result has one row per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.schema import TEXT_DIMENSIONS
from marquee.plans.star import Star

_ROW_KINDS = ("not_null", "accepted_values", "range")


def _row_test(rule) -> F.Column:
    c = F.col(rule.column_name)
    if rule.rule_kind == "not_null":
        return c.isNull()
    if rule.rule_kind == "accepted_values":
        if rule.accepted_values is None:
            return F.lit(False)
        return c.isNotNull() & ~c.cast("string").isin(list(rule.accepted_values))
    low = c < F.lit(rule.min_value) if rule.min_value is not None else F.lit(False)
    high = c > F.lit(rule.max_value) if rule.max_value is not None else F.lit(False)
    return c.isNotNull() & (low | high)


def quality_report(star: Star, rules: DataFrame) -> DataFrame:
    """Violation count and pass flag for every rule."""
    spark = rules.sparkSession
    # The rules table is configuration (a handful of rows); the plan is built from it.
    listed = rules.collect()
    counts = []
    by_table: dict[str, list] = {}
    for r in listed:
        if r.rule_kind in _ROW_KINDS:
            by_table.setdefault(r.table_name, []).append(r)
    for table, table_rules in by_table.items():
        agg = star[table].agg(*[F.count_if(_row_test(r)).alias(f"r{r.rule_id}") for r in table_rules])
        counts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                     F.col(f"r{r.rule_id}").cast("bigint").alias("violations"))
            for r in table_rules])).alias("s")).select("s.*"))
    for r in listed:
        if r.rule_kind == "unique":
            col = F.col(r.column_name)
            v = (star[r.table_name].where(col.isNotNull()).groupBy(r.column_name).count()
                 .where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")))
        elif r.rule_kind == "relationship" and r.ref_column:
            ref_table, ref_col = r.ref_column.split(".", 1)
            ref = star[ref_table].select(F.col(ref_col).alias("__ref")).distinct()
            src = star[r.table_name].where(F.col(r.column_name).isNotNull())
            v = src.join(ref, src[r.column_name] == ref["__ref"], "left_anti").agg(
                F.count(F.lit(1)).alias("violations"))
        else:
            continue
        counts.append(v.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                               F.col("violations").cast("bigint")))
    found = counts[0] if counts else spark.createDataFrame([], "rule_id bigint, violations bigint")
    for c in counts[1:]:
        found = found.unionByName(c)
    return (rules.join(found, "rule_id", "left")
            .select("rule_id", "table_name", "column_name", "rule_kind", "severity",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def quality_failures(star: Star, rules: DataFrame) -> DataFrame:
    """The rows that break a rule: rule_id, table_name, column_name, severity, row_key.

    row_key is the movie_id of a fact and the member's text in a dimension.
    There are as many rows per rule as :func:`quality_report` counts.
    """
    names = {"fact_movies": "movie_id", "dim_date": "release_label"} | {t: n for t, _, n, _ in TEXT_DIMENSIONS}
    listed = rules.collect()  # configuration, a handful of rows
    found = rules.sparkSession.createDataFrame([], "rule_id bigint, row_key string")
    for table in sorted({r.table_name for r in listed}):
        key = F.col(names[table]).cast("string").alias("row_key")
        own = [r for r in listed if r.table_name == table]
        if tests := [F.when(_row_test(r), F.lit(r.rule_id).cast("bigint")) for r in own if r.rule_kind in _ROW_KINDS]:
            broken = star[table].select(F.explode(F.array_compact(F.array(*tests))).alias("rule_id"), key)
            found = found.unionByName(broken)
        for r in own:
            rows = star[table].where(F.col(r.column_name).isNotNull()).select(F.col(r.column_name).alias("value"), key)
            if r.rule_kind == "unique":
                broken = rows.join(rows.groupBy("value").count().where("count > 1"), "value", "left_semi")
            elif r.rule_kind == "relationship" and r.ref_column:
                other, column = r.ref_column.split(".", 1)
                broken = rows.join(star[other].select(F.col(column).alias("value")), "value", "left_anti")
            else:
                continue
            found = found.unionByName(broken.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "row_key"))
    return (found.join(F.broadcast(rules.select("rule_id", "table_name", "column_name", "severity")), "rule_id")
            .select("rule_id", "table_name", "column_name", "severity", "row_key"))
