"""Every movie's values over time, from the catalogue and its feed of revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.sequences import with_neighbour
from marquee.plans.incremental import NATURAL_KEY
from marquee.plans.star import clean_loader_rows, parse_measures
from marquee.session import checkpoint_root

#: What a version says about its movie.
VERSION_COLUMNS = ("genre", "rating", "country", "company", "writer", "star", "score", "votes", "budget", "gross", "runtime")
#: The order of the catalogue's own version: before every revision.
_FIRST = -(1 << 62)


def microseconds(time: Column) -> Column:
    """A timestamp without time zone as a number, the same in every session's zone."""
    days = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = (days * 24 + F.hour(time)) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def _digest(version: str) -> Column:
    """A version's values in 16 bytes, the same for equal values: as JSON, which names them, with -0.0 as 0.0."""
    values = [(F.col(f"{version}.{c}") + F.lit(0.0) if c == "score" else F.col(f"{version}.{c}")).alias(c)
              for c in VERSION_COLUMNS]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def fact_history(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per movie and period in which its values stayed the same.

    A movie is told by its cleaned title, director and release label.  Its
    catalogue record (the last one, if there are several) holds from the start,
    so valid_from is null; each revision holds from its ``updated_at`` until the
    next one that changes a value.  Of revisions with the same time the one
    delivered last counts.  Deliveries may repeat or come in any order.
    """
    checkpoint_root(rows.sparkSession)
    values = F.struct(*VERSION_COLUMNS)
    # cleaned text is never empty, so '' can stand for null in the keys
    key = [F.coalesce(c, F.lit("")).alias(c) for c in NATURAL_KEY]
    catalogue = (parse_measures(clean_loader_rows(rows, "src_row")).groupBy(*key)
                 .agg(F.max_by(values, "src_row").alias("v"))
                 .select(*NATURAL_KEY, F.lit(_FIRST).alias("at"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), "v"))
    revisions = (parse_measures(clean_loader_rows(feed, "feed_row", keep=("batch_no", "updated_at")))
                 .groupBy(*key, "updated_at").agg(F.max_by(values, F.struct("batch_no", "feed_row")).alias("v"))
                 .select(*NATURAL_KEY, microseconds(F.col("updated_at")).alias("at"),
                         F.col("updated_at").alias("valid_from"), "v"))
    versions = catalogue.unionByName(revisions).checkpoint()
    # Digests are compared, so that a version is not shuffled again for its successor.
    compared = with_neighbour(versions.withColumn("digest", _digest("v")), NATURAL_KEY, "at", {"before": "digest"})
    changes = compared.where(F.col("before").isNull() | (F.col("digest") != F.col("before"))).drop("before", "digest").checkpoint()
    closed = with_neighbour(changes, NATURAL_KEY, "at", {"valid_to": "valid_from"}, after=True)
    name, director, label = [F.nullif(F.col(c), F.lit("")) for c in NATURAL_KEY]
    return closed.select(name.alias("movie_name"), director.alias("director"), label.alias("release_label"), "valid_from",
                         "valid_to", F.col("valid_to").isNull().alias("is_current"), "v.*")


def values_at(history: DataFrame, moment: Column) -> DataFrame:
    """Every movie as it was at a moment, by :func:`fact_history`."""
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= moment))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
