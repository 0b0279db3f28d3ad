"""The flat, typed movies table: the cleaned file loaded by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import flat_float, flat_integer
from marquee.operators.keys import rank_by_order
from marquee.operators.shaping import preview
from marquee.plans.star import loader_rows

_INT_COLUMNS = {"year": "int", "votes": "bigint", "budget": "bigint", "gross": "bigint", "runtime": "int"}


def load_flat_table(rows: DataFrame, order_col: str = "src_row", start: int = 0) -> DataFrame:
    """Cleaned rows as typed flat-table rows, mapped by name, with dense ids.

    Text keeps its exact value; a number must be a finite plain numeral
    (integers rounded half to even, null outside their type).
    """
    r = loader_rows(rows)
    ranked = rank_by_order(r, order_col, "id", start=start)
    typed = {c: flat_integer(c, kind) for c, kind in _INT_COLUMNS.items()}
    typed["score"] = flat_float("score")
    return ranked.select(
        "id", "name", "rating", "genre", typed["year"].alias("year"), "released",
        typed["score"].alias("score"), typed["votes"].alias("votes"), "director", "writer", "star",
        "country", typed["budget"].alias("budget"), typed["gross"].alias("gross"), "company",
        typed["runtime"].alias("runtime"))


def sample_movie_titles(flat: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` titles of the flat table (a connection check)."""
    return preview(flat.select(F.col("name").alias("movie_name")), n)
