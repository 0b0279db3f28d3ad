"""The star warehouse: build dimensions and facts, validate, and query.

``build_star`` returns the seven tables as lazy DataFrames (dimensions
materialised through a checkpoint, facts left as a plan), which is what
the reports read.  ``marquee.sources.warehouse.load_star`` runs the same
computation as a restartable load into parquet tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions import clean_text, trim_whitespace
from marquee.functions.numbers import DECIMAL_NUMERAL
from marquee.operators.dimensions import (
    date_members, extend_date_dimension, extend_dimensions, split_dimensions,
)
from marquee.operators.joins import lookup_key, lookup_many
from marquee.operators.keys import max_key, rank_by_order
from marquee.operators.shaping import (
    add_missing_columns, normalize_headers, rename_if_absent, top_k,
)
from marquee.plans.schema import (
    DIMENSION_TABLES, FACT_KEYS, LOADER_RENAMES, LOADER_SCHEMA, REPORT_COLUMNS,
    STAR_SCHEMAS, STAR_TABLES, TEXT_DIMENSIONS,
)
from marquee.session import ROW_ID, numbered_copy

_TEXT_LOADER_COLUMNS = ("name", "rating", "genre", "released", "director", "writer", "star",
                        "country", "company")


class Star:
    """The seven warehouse tables, with their row counts where these are known."""

    def __init__(self, tables: Mapping[str, DataFrame], sizes: Mapping[str, int] | None = None):
        self.tables = dict(tables)
        self._sizes: dict[str, int] = dict(sizes or {})

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def rows(self, name: str) -> int:
        if name not in self._sizes:
            self._sizes[name] = self.tables[name].count()
        return self._sizes[name]


def empty_star(spark: SparkSession) -> Star:
    def none(schema: StructType) -> DataFrame:  # a plan that the optimiser knows to be empty
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).where("false")

    return Star({t: none(STAR_SCHEMAS[t]) for t in STAR_TABLES}, sizes={t: 0 for t in STAR_TABLES})


def _start_after(star: Star, table: str, key: str) -> int:
    """The largest id of a table (0 when it is known to be empty)."""
    return 0 if star.rows(table) == 0 else max_key(star[table], key)


def loader_rows(df: DataFrame) -> DataFrame:
    """Normalise headers and rename cleaned-file columns to the loader's names.

    A column the input lacks becomes null, giving an empty dimension and null
    fact values instead of an error.
    """
    renamed = rename_if_absent(normalize_headers(df), LOADER_RENAMES)
    return add_missing_columns(renamed, LOADER_SCHEMA)


def clean_loader_rows(rows: DataFrame, order_col: str, keep=()) -> DataFrame:
    """Cleaned text columns plus the raw measures, keyed by ``order_col``."""
    r = loader_rows(rows)
    cleaned = {c: clean_text(c).alias(c) for c in _TEXT_LOADER_COLUMNS}
    measures = [F.col(c) for c in ("score", "votes", "budget", "gross", "runtime")]
    return r.select(F.col(order_col), *[F.col(k) for k in keep], *cleaned.values(), *measures)


def persist_counted(df: DataFrame) -> DataFrame:
    """Keep a small intermediate result in memory (recomputed if an executor is lost)."""
    df = df.persist()
    df.count()
    return df


def new_dimension_rows(cleaned: DataFrame, existing: Star, order_col: str
                       ) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Rows each dimension gains from ``cleaned`` (existing ids are kept).

    The five text dimensions come from one pass over the rows; the date
    dimension is numbered by first appearance.  Also returns the persisted
    intermediates, for the caller to release once written.
    """
    text = persist_counted(extend_dimensions(existing.tables, cleaned, TEXT_DIMENSIONS))
    added = split_dimensions(text, TEXT_DIMENSIONS)
    dates = persist_counted(extend_date_dimension(
        existing["dim_date"], date_members(cleaned, "released", order_col),
        start=_start_after(existing, "dim_date", "date_id")))
    added["dim_date"] = dates
    return added, [text, dates]


_MEASURES = (("score", "float"), ("votes", "int"), ("budget", "int"), ("gross", "int"),
             ("runtime", "int32"))


def parse_measures(df: DataFrame) -> DataFrame:
    """Replace the text measures by numbers, one named step at a time.

    Each measure's trimmed text and parsed value are computed once and
    referenced by name, which keeps the generated code per row small
    (a single fused expression for all five measures outgrows what the JVM
    compiles).
    """
    texts = {f"__t_{c}": (F.regexp_replace(c, ",", "") if kind != "float" else F.col(c)) for c, kind in _MEASURES}
    df = df.withColumns(texts)
    df = df.withColumns({n: trim_whitespace(n) for n in texts})
    df = df.withColumns({f"__v_{c}": F.when(F.col(f"__t_{c}").rlike(DECIMAL_NUMERAL),
                                            F.regexp_replace(f"__t_{c}", "_", "").try_cast("double"))
                         for c, _ in _MEASURES})
    # Finite values only; integers also below 2**63, which a cast would saturate.
    limit = {"float": float("inf"), "int": 9.223372036854775808e18, "int32": 9.223372036854775808e18}
    kept = {c: F.when((F.abs(F.col(f"__v_{c}")) < F.lit(float("inf"))) & (F.col(f"__v_{c}") < F.lit(limit[kind])),
                      F.col(f"__v_{c}")) for c, kind in _MEASURES}
    typed = {"float": lambda x: x, "int": lambda x: x.try_cast("bigint"),
             "int32": lambda x: x.try_cast("bigint").try_cast("int")}
    df = df.withColumns({c: typed[kind](kept[c]) for c, kind in _MEASURES})
    return df.drop(*[f"__{p}_{c}" for c, _ in _MEASURES for p in ("t", "v")])


def staged_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with their measures parsed, written once for the several passes of a load."""
    return numbered_copy(parse_measures(cleaned), "staged-rows")


#: Dimensions that grow with the facts.
_LARGE_DIMENSIONS = ("dim_person", "dim_date")


def fact_values(staged: DataFrame, star: Star, keep=(), ids: DataFrame | None = None) -> DataFrame:
    """Fact columns (without movie_id) for staged rows, with their keys looked up.

    Persons and dates, which grow with the facts, are looked up apart from the
    rows, so that each row is shuffled once.  ``ids`` may hold further columns by ``ROW_ID``.
    """
    name_of = {t: (k, n) for t, k, n, _ in TEXT_DIMENSIONS}
    name_of["dim_date"] = ("date_id", "release_label")
    f = staged
    for out, col, table in FACT_KEYS:
        if table not in _LARGE_DIMENSIONS:
            key, name = name_of[table]
            f = lookup_key(f, star[table], col, name, key, out)
    found = lookup_many(
        staged, ROW_ID, [(col, table, out) for out, col, table in FACT_KEYS if table in _LARGE_DIMENSIONS],
        {t: star[t].select(F.col(name_of[t][1]).alias("match"), F.col(name_of[t][0]).alias("take"))
         for t in _LARGE_DIMENSIONS})
    f = f.join(found, ROW_ID, "left")
    if ids is not None:
        f = f.join(ids, ROW_ID)
    return f.select(
        *[F.col(k) for k in keep],
        F.col("name").alias("movie_name"),
        *[out for out, _, _ in FACT_KEYS],
        "score", "votes", "budget", "gross", "runtime",
    )


FACT_VALUE_COLUMNS = tuple(STAR_SCHEMAS["fact_movies"].fieldNames()[1:])


def build_fact(staged: DataFrame, star: Star, order_col: str, start: int = 0) -> DataFrame:
    """One fact per staged row; ``movie_id`` is ``start`` plus the rank by ``order_col``.

    Only the order and the row ids are shuffled for ranking.
    """
    ranked = rank_by_order(staged.select(ROW_ID, order_col), order_col, "movie_id", start=start)
    return fact_values(staged, star, keep=("movie_id",), ids=ranked.select(ROW_ID, "movie_id"))


def star_increment(rows: DataFrame, existing: Star, order_col: str = "src_row",
                   write_dimensions=None) -> dict[str, DataFrame]:
    """The rows one load adds to every table of ``existing``.

    Dimension rows come first and are materialised (``write_dimensions``
    may write them and return the written copies); the fact rows look up
    the dimensions as they stand after this load.
    """
    cleaned = staged_rows(clean_loader_rows(rows, order_col))
    added, held = new_dimension_rows(cleaned, existing, order_col)
    if write_dimensions is not None:
        added = write_dimensions(added)
        for df in held:
            df.unpersist()
    whole = Star({t: existing[t].unionByName(added[t]) for t in DIMENSION_TABLES})
    start = _start_after(existing, "fact_movies", "movie_id")
    added["fact_movies"] = build_fact(cleaned, whole, order_col, start)
    return added


def build_star(rows: DataFrame, existing: Star | None = None, order_col: str = "src_row") -> Star:
    """The star after loading ``rows`` into ``existing`` (empty by default)."""
    base = existing or empty_star(rows.sparkSession)
    added = star_increment(rows, base, order_col)
    return Star({t: base[t].unionByName(added[t]) for t in STAR_TABLES})


# ---------------------------------------------------------------- validation

def _per_table(columns: Mapping[str, DataFrame]) -> dict[str, Row]:
    """For each table with rows: how many have a repeated ``value`` or none, the different values, the lowest and highest."""
    tables = list(columns)
    stacked = None
    for n, t in enumerate(tables):
        part = columns[t].select(F.lit(n).alias("tbl"), "value")
        stacked = part if stacked is None else stacked.unionByName(part)
    per_value = stacked.groupBy("tbl", "value").agg(F.count(F.lit(1)).alias("n"))
    return {tables[r.tbl]: r for r in per_value.groupBy("tbl").agg(
        F.sum(F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dups"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("different"), F.min("value").alias("low"), F.max("value").alias("high")).collect()}


def check_star_constraints(star: Star) -> DataFrame:
    """One row per constraint with its number of violating rows (0 when met).

    Primary keys of all seven tables, unique and not-null dimension names,
    and the eight fact foreign keys (a null foreign key is valid).  Ids and
    names are stacked as (table, value) and counted per value, so duplicates
    and nulls of every column fall out of one grouped aggregation each.  The
    foreign keys take one pass over the facts: where a dimension's ids have no
    gaps, as loads leave them, a key is valid within their range; other
    dimensions are joined.
    """
    keys = {t: STAR_SCHEMAS[t].fieldNames()[0] for t in STAR_TABLES}
    ids_of = _per_table({t: star[t].select(F.col(keys[t]).alias("value")) for t in STAR_TABLES})
    names_of = _per_table({t: star[t].select(F.col(n).alias("value")) for t, _, n, _ in TEXT_DIMENSIONS})
    rules = []
    for t in STAR_TABLES:
        rules.append((f"{t}.{keys[t]}.pk", t, ids_of[t].dups + ids_of[t].nulls if t in ids_of else 0))
    for t, _, n, _ in TEXT_DIMENSIONS:
        rules.append((f"{t}.{n}.unique", t, names_of[t].dups if t in names_of else 0))
        rules.append((f"{t}.{n}.not_null", t, names_of[t].nulls if t in names_of else 0))
    table_checks = star["fact_movies"].sparkSession.createDataFrame(
        rules, "constraint_name string, table_name string, violations bigint")

    fact = star["fact_movies"]
    checks = []
    for out, _, table in FACT_KEYS:
        known = ids_of.get(table)
        if known and known.low is not None and known.high - known.low + 1 == known.different:
            checks.append(F.count_if(~F.col(out).between(known.low, known.high)).alias(out))
            continue
        ids = (star[table].select(F.col(keys[table]).alias(f"__ref_{out}")).distinct()
               .withColumn(f"__hit_{out}", F.lit(True)))
        fact = fact.join(ids, fact[out] == ids[f"__ref_{out}"], "left")
        checks.append(F.count_if(F.col(out).isNotNull() & F.col(f"__hit_{out}").isNull()).alias(out))
    fk_rows = fact.agg(*checks).select(F.explode(F.array(*[
        F.struct(F.lit(f"fact_movies.{out}.fk").alias("constraint_name"),
                 F.lit("fact_movies").alias("table_name"),
                 F.col(out).cast("bigint").alias("violations")) for out, _, _ in FACT_KEYS])).alias("r")
    ).select("r.*")
    return table_checks.unionByName(fk_rows)


class StarValidationError(RuntimeError):
    """Raised when a load breaks a warehouse constraint; nothing is published."""


def assert_load_valid(existing: Star, dimensions: Mapping[str, DataFrame], facts: DataFrame) -> DataFrame:
    """Check the star that a load would publish, without reading the old facts again.

    Those were checked by their own loads, so new ``facts`` are sound when
    they are among themselves and their ids lie above all old ones.
    """
    report = assert_star_valid(Star({**dimensions, "fact_movies": facts}))
    last = _start_after(existing, "fact_movies", "movie_id")
    reused = facts.where(F.col("movie_id") <= last).count() if last else 0
    if reused:
        raise StarValidationError(f"constraint violations: fact_movies.movie_id.pk={reused}")
    return report


def assert_star_valid(star: Star) -> DataFrame:
    """Run the constraint checks and raise when any is violated."""
    report = check_star_constraints(star).cache()
    broken = report.where("violations > 0").collect()
    if broken:
        raise StarValidationError(
            "constraint violations: " + ", ".join(f"{r.constraint_name}={r.violations}" for r in broken))
    return report


def load_summary(input_rows: int, star: Star, facts_inserted: int, spark: SparkSession) -> DataFrame:
    """The counts a load reports: input rows, members per dimension, facts inserted."""
    items = [
        ("input_rows", input_rows),
        ("genres", star.rows("dim_genre")),
        ("ratings", star.rows("dim_rating")),
        ("countries", star.rows("dim_country")),
        ("companies", star.rows("dim_company")),
        ("persons", star.rows("dim_person")),
        ("dates", star.rows("dim_date")),
        ("facts_inserted", facts_inserted),
    ]
    return spark.createDataFrame(items, "item string, count bigint")


# ------------------------------------------------------------------ queries

def _people(star: Star, key: str, name: str) -> DataFrame:
    return star["dim_person"].select(F.col("person_id").alias(key), F.col("person_name").alias(name))


def star_join(star: Star) -> DataFrame:
    """Facts inner-joined to genre, rating, director, star and date.

    A null or unmatched key in any of these drops the fact; writer, country
    and company are not joined and drop nothing.
    """
    return (
        star["fact_movies"]
        .join(star["dim_genre"], "genre_id")
        .join(star["dim_rating"], "rating_id")
        .join(_people(star, "director_id", "director"), "director_id")
        .join(_people(star, "star_id", "star"), "star_id")
        .join(star["dim_date"].select("date_id", "release_year", "quarter"), "date_id")
    )


def star_join_movies(star: Star) -> DataFrame:
    """Every fact surviving the report's inner star join, with dimension names."""
    return star_join(star).select("movie_id", *REPORT_COLUMNS)


def top_grossing_movies(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing joined facts, nulls last, ties by movie_id."""
    ranked = top_k(star_join(star), "gross", k, tiebreak=("movie_id",))
    return ranked.select(*REPORT_COLUMNS)


def star_denormalized(star: Star) -> DataFrame:
    """Every fact with all its dimension names; a missing key gives nulls."""
    return with_member_names(star, dated=True)


def with_member_names(star: Star, dated: bool = False) -> DataFrame:
    """Every fact with all its dimension names; ``dated`` adds its full_date, which makes the lookup wider."""
    people = star["dim_person"].select(F.col("person_id").alias("match"), F.col("person_name").alias("text"),
                                       F.lit(None).cast("date").alias("day"))
    dates = star["dim_date"].select(F.col("date_id").alias("match"), F.col("release_label").alias("text"),
                                    F.col("full_date").alias("day"))
    take = F.struct("text", "day") if dated else F.col("text")
    found = lookup_many(star["fact_movies"], "movie_id", [
        *[(f"{role}_id", "dim_person", role) for role in ("director", "writer", "star")], ("date_id", "dim_date", "date")],
        {t: members.select("match", take.alias("take")) for t, members in (("dim_person", people), ("dim_date", dates))})
    f = star["fact_movies"].join(found, "movie_id", "left")
    for table, key, name, _ in TEXT_DIMENSIONS[:4]:
        f = f.join(star[table].select(key, name), key, "left")
    text = {c: F.col(f"{c}.text" if dated else c) for c in ("director", "writer", "star", "date")}
    return f.select(
        "movie_id", "movie_name", "genre_name", "rating_code", "country_name", "company_name",
        *[text[role].alias(role) for role in ("director", "writer", "star")],
        text["date"].alias("release_label"), *([F.col("date.day").alias("full_date")] if dated else []),
        "score", "votes", "budget", "gross", "runtime",
    )


def named_facts(star: Star) -> DataFrame:
    """Every fact with the names of its dimension members in place of their ids."""
    return with_member_names(star).withColumnsRenamed({
        "genre_name": "genre", "rating_code": "rating", "country_name": "country", "company_name": "company"})
