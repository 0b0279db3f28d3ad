"""Dense surrogate keys without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task, and
``monotonically_increasing_id`` depends on how the data happens to be split.
Both are wrong for keys that must be dense (1..n), repeatable and computed
over billions of rows.  The approach here:

1. Cut the rows into buckets that respect the order: for an ordered key, the
   bucket boundaries are approximate quantiles, collected once as literals
   (at most ``buckets`` numbers), so every recomputation after a lost
   executor gives the same buckets; for keys whose order is free, the bucket
   is a hash of the key.
2. Number the rows within each bucket with ``row_number`` (one shuffle; each
   bucket holds about n / buckets rows, so no task holds a hot share).
3. Count rows per bucket (partial aggregation, a tiny result), turn the
   counts into running offsets, and add them back with a join whose small
   side is bounded by the bucket count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__key_bucket"
_ROWNUM = "__key_rownum"
_OFFSET = "__key_offset"
_ORDER = "__key_order"


def default_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _number(df: DataFrame, place: Callable[[DataFrame], DataFrame], order_cols: Sequence, rank_col: str,
            group_cols: Sequence[str], start, bounded_groups: bool = False,
            keys: DataFrame | None = None) -> DataFrame:
    """Number rows by bucket, which ``place`` adds, and by ``order_cols`` within."""
    part = [*group_cols, _BUCKET]
    within = Window.partitionBy(*part).orderBy(*order_cols)
    numbered = place(df).withColumn(_ROWNUM, F.row_number().over(within))
    counts = place(df if keys is None else keys).groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    if not group_cols or bounded_groups:
        # One row per (group, bucket): bounded by the bucket count times a
        # known, small number of groups.
        offsets = F.broadcast(offsets)
    start_col = F.col(start) if isinstance(start, str) else F.lit(int(start))
    return (
        numbered.join(offsets, part)
        .withColumn(rank_col, (start_col + F.col(_OFFSET) + F.col(_ROWNUM)).cast("bigint"))
        .drop(_BUCKET, _ROWNUM, _OFFSET)
    )


def quantile_bounds(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Approximate bucket boundaries of a numeric column (driver gets <= buckets values)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    raw = df.select(F.col(col).cast("double").alias(_ORDER)).approxQuantile(
        _ORDER, probs, 1.0 / (4 * buckets))
    return sorted({b for b in raw if b == b and abs(b) != float("inf")})


def rank_by_order(df: DataFrame, order_col: str, rank_col: str, *,
                  group_cols: Sequence[str] = (), start=0, buckets: int | None = None,
                  descending: bool = False, bounded_groups: bool = False,
                  keys: DataFrame | None = None) -> DataFrame:
    """Add ``rank_col`` = start + 1-based position of each row by a numeric key.

    Positions are counted within ``group_cols`` when given.  Ties get
    distinct consecutive numbers in arbitrary order.  ``keys`` may hold the
    same rows' keys by a cheaper plan, for finding and counting the buckets.
    """
    n = buckets or default_buckets(df)
    bounds = quantile_bounds(df if keys is None else keys, order_col, n)
    key = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
    if descending:
        key = -key
        bounds = sorted(-b for b in bounds)
    bucketizer = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol=_ORDER, outputCol=_BUCKET,
                            handleInvalid="keep") if bounds else None

    def place(rows: DataFrame) -> DataFrame:
        if bucketizer is None:
            return rows.withColumn(_BUCKET, F.lit(0.0))
        return bucketizer.transform(rows.withColumn(_ORDER, key)).drop(_ORDER)

    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    return _number(df, place, [order], rank_col, group_cols, start, bounded_groups, keys)


def rank_by_two_keys(df: DataFrame, major_col: str, minor_col: str, rank_col: str, *,
                     start=0) -> DataFrame:
    """Rank rows by (major, minor), where the major key has few distinct values.

    Rows are ranked by the minor key within each major value (bucketed, so a
    large major group is spread over many tasks), then shifted by the number
    of rows under smaller major values.  Suits delivery batches of a feed.
    """
    within = rank_by_order(df, minor_col, "__minor_rank", group_cols=[major_col],
                           bounded_groups=True)
    counts = df.groupBy(major_col).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(major_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(major_col, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__major_offset"))
    start_col = F.col(start) if isinstance(start, str) else F.lit(int(start))
    return (within.join(F.broadcast(offsets), major_col)
            .withColumn(rank_col, (start_col + F.col("__major_offset") + F.col("__minor_rank")).cast("bigint"))
            .drop("__minor_rank", "__major_offset"))


def dense_ids(df: DataFrame, key_col: str, id_col: str, *, start=0,
              group_cols: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Give each row of ``df`` (distinct keys) a distinct id ``start+1 .. start+n``.

    With ``group_cols`` the ids are dense within each group (a small, known
    set of groups, such as the dimensions of a star), and ``start`` may name
    a column holding each group's starting point.  The order of ids is free;
    rows are spread by a hash of the key, so the result does not depend on
    how the input is partitioned.
    """
    n = buckets or default_buckets(df)

    def place(rows: DataFrame) -> DataFrame:
        return rows.withColumn(_BUCKET, F.pmod(F.xxhash64(F.col(key_col)), F.lit(n)))

    return _number(df, place, [F.col(key_col)], id_col, group_cols, start,
                   bounded_groups=bool(group_cols))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key of a table, 0 when empty (one scalar to the Spark driver)."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
