"""Entry points: one function per named job, each taking (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
(warehouse loads, cleaned files, stream sinks) keep their output in a fresh
folder below the session's shared checkpoint folder.  Reports read the
warehouse loaded from ``movie_rows``, loaded once per input folder and
session, as a warehouse serves many queries after one load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.profiling import with_types
from marquee.operators.sketches import approx_distinct, heavy_hitters
from marquee.functions import clean_text
from marquee.plans import (cleaning, feed_effects, history, incremental, master, member_figures, rankings, raw, raw_fields,
                           reports, running_profile, versions)
from marquee.plans import star as star_plan
from marquee.plans.flat import load_flat_table, sample_movie_titles as sample_titles
from marquee.plans.quality import quality_failures, quality_report as evaluate_rules
from marquee.plans.schema import FLAT_SCHEMA, MOVIE_COLUMNS, NOT_MENTIONED
from marquee.session import work_dir
from marquee.sources.csv import read_text_csv, scan_csv_in_order, write_csv, write_csv_in_order
from marquee.sources.tables import read_table
from marquee.sources.warehouse import LoadResult, Warehouse, load_star


def movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_rows")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


_LOADED: dict[tuple[str, str], LoadResult] = {}


def movie_load(spark: SparkSession, data_dir: str) -> LoadResult:
    """The star loaded from ``data_dir``'s movie_rows, once per session."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _LOADED:
        wh = Warehouse(spark, work_dir(spark, "star"))
        _LOADED[key] = load_star(wh, movie_rows(spark, data_dir), "initial")
    return _LOADED[key]


def movie_star(spark: SparkSession, data_dir: str) -> star_plan.Star:
    """The committed star loaded from movie_rows."""
    return movie_load(spark, data_dir).star


# ------------------------------------------------------------ raw export file

def split_raw_lines(spark, data_dir):
    """Raw lines split into comma fragments and the 16 semicolon pieces."""
    return raw.split_raw_lines(movie_lines(spark, data_dir))


def skip_malformed_lines(spark, data_dir):
    """Raw lines kept by a reader that skips lines with too many fields."""
    return raw.skip_malformed_lines(movie_lines(spark, data_dir))


def raw_fragment_counts(spark, data_dir):
    """Frequency of each third comma fragment of the raw lines."""
    return raw.raw_fragment_counts(movie_lines(spark, data_dir))


def _clean_export(spark, data_dir) -> tuple[DataFrame, str]:
    """Classify the raw lines once (a written table), then write the cleaned
    CSV and the quarantine beside it from that copy.  Returns the copy and the folder."""
    out = work_dir(spark, "cleaned")
    raw.classify_raw_lines(movie_lines(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/classified")
    classified = spark.read.parquet(f"{out}/classified")
    write_csv(raw.usable_rows(classified), f"{out}/cleaned_movies")
    write_csv(raw.rejected_lines(classified), f"{out}/quarantine")
    return classified, out


def clean_raw_movie_file(spark, data_dir):
    """Clean the raw export; writes the cleaned CSV and the quarantine beside it."""
    classified, _ = _clean_export(spark, data_dir)
    return raw.usable_rows(classified)


def quarantine_raw_lines(spark, data_dir):
    """Clean the raw export; returns the lines written to the quarantine, with the reason."""
    classified, _ = _clean_export(spark, data_dir)
    return raw.rejected_lines(classified)


def raw_to_top_grossing(spark, data_dir):
    """Raw export -> cleaned CSV -> star warehouse -> top-grossing report."""
    _, out = _clean_export(spark, data_dir)
    text = read_text_csv(spark, f"{out}/cleaned_movies", ["line_id", *MOVIE_COLUMNS])
    rows = text.withColumn("src_row", F.col("line_id").cast("bigint")).drop("line_id")
    loaded = load_star(Warehouse(spark, f"{out}/warehouse"), rows, "initial")
    return star_plan.top_grossing_movies(loaded.star)


def read_raw_export(spark, data_dir):
    """The raw export as 15 typed fields, without loss; malformed lines are written to a quarantine."""
    records, _ = _read_export(spark, data_dir)
    return records


def _read_export(spark, data_dir) -> tuple[DataFrame, str]:
    out = work_dir(spark, "export")
    raw_fields.split_fields(movie_lines(spark, data_dir)).write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    raw_fields.malformed_lines(split).write.parquet(f"{out}/quarantine")
    return raw_fields.typed_records(split), out


def raw_export_to_dashboards(spark, data_dir):
    """Raw export -> typed records -> star with repaired dates -> dashboard tables; returns the quarters' top lists."""
    records, out = _read_export(spark, data_dir)
    rows = _with_repaired_dates(raw_fields.as_movie_rows(records), f"{out}/dated_rows")
    star = load_star(Warehouse(spark, f"{out}/warehouse"), rows, "initial").star
    reports.write_dashboards(star, f"{out}/dashboards")
    return spark.read.parquet(f"{out}/dashboards/top_grossing_by_quarter")


# --------------------------------------------------------- cleaned movie rows

def clean_text_fields(spark, data_dir):
    """Cleaned movie rows with every text field trimmed and nulled."""
    return cleaning.clean_text_fields(movie_rows(spark, data_dir))


def parse_numeric_measures(spark, data_dir):
    """Numeric columns of the movie rows parsed leniently."""
    return cleaning.parse_numeric_measures(movie_rows(spark, data_dir))


def parse_release_dates(spark, data_dir):
    """Distinct release labels parsed into dates and parts."""
    return cleaning.parse_release_dates(movie_rows(spark, data_dir))


def unparsed_release_labels(spark, data_dir):
    """Release labels that no layout parses."""
    return cleaning.unparsed_release_labels(movie_rows(spark, data_dir))


def repair_release_dates(spark, data_dir):
    """Release labels repaired by suffix removal or year completion."""
    return cleaning.repair_release_dates(movie_rows(spark, data_dir))


def person_name_variants(spark, data_dir):
    """Person names that differ only by case, accents or spacing."""
    return cleaning.person_name_variants(movie_rows(spark, data_dir))


def misspelt_person_names(spark, data_dir):
    """Pairs of person names that differ by a single letter."""
    names = f"{work_dir(spark, 'names')}/person_names"
    cleaning.person_name_rows(movie_rows(spark, data_dir)).write.parquet(names)
    return cleaning.misspelt_person_names(spark.read.parquet(names))


def duplicate_movie_rows(spark, data_dir):
    """Groups of identical movie rows."""
    return cleaning.duplicate_movie_rows(movie_rows(spark, data_dir))


def column_value_counts(spark, data_dir):
    """Value frequencies of every text column."""
    return cleaning.column_value_counts(movie_rows(spark, data_dir))


def missing_value_profile(spark, data_dir):
    """Missing-value spellings per column."""
    return cleaning.missing_value_profile(movie_rows(spark, data_dir))


def infer_column_types(spark, data_dir):
    """The type of every text column by its values; also writes the rows with these types."""
    rows, out = movie_rows(spark, data_dir), work_dir(spark, "typed")
    cleaning.infer_column_types(rows).write.parquet(f"{out}/types")
    types = spark.read.parquet(f"{out}/types")
    with_types(rows, types).write.parquet(f"{out}/movie_rows")
    return types


def column_profile(spark, data_dir):
    """Shape of every text column."""
    return cleaning.column_profile(movie_rows(spark, data_dir))


def approx_distinct_titles(spark, data_dir):
    """Row count and estimated distinct cleaned titles."""
    rows = movie_rows(spark, data_dir)
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                    approx_distinct(clean_text("movie_name")).alias("titles"))


def approx_people_per_country(spark, data_dir):
    """Per country: rows and estimated distinct people on its movies."""
    rows = movie_rows(spark, data_dir)
    country = clean_text("country")
    per_row = rows.select(country.alias("country"),
                          F.array(*[clean_text(c) for c in ("director", "writer", "star")]).alias("people"))
    counted = per_row.where(F.col("country").isNotNull())
    row_counts = counted.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    people = (counted.select("country", F.explode("people").alias("person"))
              .where(F.col("person").isNotNull() & (F.col("person") != NOT_MENTIONED))
              .groupBy("country").agg(approx_distinct("person", 0.01).alias("people")))
    return row_counts.join(people, "country", "left").select(
        "country", "rows", F.coalesce("people", F.lit(0)).alias("people"))


def approx_heavy_companies(spark, data_dir):
    """Companies holding at least one percent of all movie rows."""
    rows = movie_rows(spark, data_dir).select(clean_text("company").alias("company"))
    return heavy_hitters(rows, "company", 0.01).select("company", F.col("rows").alias("est_rows"))


# ------------------------------------------------------------- star warehouse

def build_star_schema(spark, data_dir):
    """Load movie_rows into an empty warehouse; returns the published facts."""
    wh = Warehouse(spark, work_dir(spark, "star"))
    return load_star(wh, movie_rows(spark, data_dir), "initial").star["fact_movies"]


def load_star_from_csv(spark, data_dir):
    """Write the movie rows as CSV files without row numbers, load the star from these, and return its facts with names."""
    out = work_dir(spark, "csv-star")
    write_csv_in_order(movie_rows(spark, data_dir).select("src_row", *MOVIE_COLUMNS), f"{out}/cleaned_movies", "src_row")
    rows = scan_csv_in_order(spark, f"{out}/cleaned_movies", f"{out}/records", "src_row")
    star = load_star(Warehouse(spark, f"{out}/warehouse"), rows, "initial").star
    return star_plan.named_facts(star)


def _with_repaired_dates(rows: DataFrame, path: str) -> DataFrame:
    """Rows with repaired release dates, written to ``path``: a load reads its rows several times, and repairs are slow."""
    cleaning.with_repaired_dates(rows).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def load_dated_star(spark, data_dir):
    """Load movie_rows with repaired release dates; returns every fact with its date."""
    out = work_dir(spark, "dated-star")
    rows = _with_repaired_dates(movie_rows(spark, data_dir), f"{out}/dated_rows")
    star = load_star(Warehouse(spark, f"{out}/warehouse"), rows, "initial").star
    return star["fact_movies"].join(star["dim_date"], "date_id", "left").select(
        "movie_id", "movie_name", "date_id", "release_label", "full_date", "release_year", "release_month", "quarter",
        "gross")


def load_summary(spark, data_dir):
    """Counts reported by one load of movie_rows into an empty warehouse."""
    return movie_load(spark, data_dir).summary


def check_star_constraints(spark, data_dir):
    """Key, uniqueness, not-null and foreign-key checks of the loaded star."""
    return star_plan.check_star_constraints(movie_star(spark, data_dir))


def genre_dimension(spark, data_dir):
    """The genre dimension as the load writes it: one id per distinct cleaned genre."""
    return movie_star(spark, data_dir)["dim_genre"]


def rating_dimension(spark, data_dir):
    """The audience-rating dimension: one id per distinct cleaned rating code."""
    return movie_star(spark, data_dir)["dim_rating"]


def country_dimension(spark, data_dir):
    """The country dimension: one id per distinct cleaned country."""
    return movie_star(spark, data_dir)["dim_country"]


def company_dimension(spark, data_dir):
    """The production-company dimension: one id per distinct cleaned company."""
    return movie_star(spark, data_dir)["dim_company"]


def person_dimension(spark, data_dir):
    """The shared person dimension: directors, writers and stars as one set of names."""
    return movie_star(spark, data_dir)["dim_person"]


def date_dimension(spark, data_dir):
    """The release-date dimension: one row per distinct label, ids by first appearance, parsed parts."""
    return movie_star(spark, data_dir)["dim_date"]


def top_grossing_movies(spark, data_dir):
    """The ten highest-grossing movies over the star."""
    return star_plan.top_grossing_movies(movie_star(spark, data_dir))


def star_join_movies(spark, data_dir):
    """All facts surviving the report's inner star join."""
    return star_plan.star_join_movies(movie_star(spark, data_dir))


def star_denormalized(spark, data_dir):
    """Every fact joined back to all its dimensions."""
    return star_plan.star_denormalized(movie_star(spark, data_dir))


def quality_report(spark, data_dir):
    """The listed data-quality rules evaluated on the loaded star."""
    return evaluate_rules(movie_star(spark, data_dir), read_table(spark, data_dir, "quality_rules"))


def quality_rule_failures(spark, data_dir):
    """The rows that break each data-quality rule, written next to the rules' violation counts."""
    star, rules = movie_star(spark, data_dir), read_table(spark, data_dir, "quality_rules")
    out = work_dir(spark, "quality")
    evaluate_rules(star, rules).write.parquet(f"{out}/report")
    quality_failures(star, rules).write.parquet(f"{out}/failures")
    return spark.read.parquet(f"{out}/failures")


def load_flat_movies(spark, data_dir):
    """Load movie_rows into the flat movies table; returns the table."""
    wh = Warehouse(spark, work_dir(spark, "flat"), {"movies": FLAT_SCHEMA})
    wh.create_tables(["movies"])
    wh.append("movies", load_flat_table(movie_rows(spark, data_dir)), "initial")
    wh.commit("initial")
    return wh.read("movies")


def sample_movie_titles(spark, data_dir):
    """Any ten titles of the flat movies table."""
    return sample_titles(load_flat_movies(spark, data_dir))


# ------------------------------------------------------------------ dashboards

def top_grossing_by_year(spark, data_dir):
    """The ten highest-grossing dated movies of each release year."""
    return reports.top_grossing_by_period(movie_star(spark, data_dir), "year")


def top_grossing_by_quarter(spark, data_dir):
    """The ten highest-grossing dated movies of each release year and quarter."""
    return reports.top_grossing_by_period(movie_star(spark, data_dir), "quarter")


def genre_average_score(spark, data_dir):
    """Movies, scored movies and mean known score per genre."""
    return reports.genre_average_score(movie_star(spark, data_dir))


def budget_vs_gross(spark, data_dir):
    """Per movie: known budget and gross, profit and gross-to-budget multiple."""
    return reports.budget_vs_gross(movie_star(spark, data_dir))


def company_performance(spark, data_dir):
    """Per company: movies, total known budget and gross, mean known score."""
    return reports.company_performance(movie_star(spark, data_dir))


def director_trends(spark, data_dir):
    """Per director and year: output, known gross and score, change in gross from the previous active year."""
    return reports.person_trends(movie_star(spark, data_dir), "director")


def star_trends(spark, data_dir):
    """Per lead star and year: output, known gross and score, change in gross from the previous active year."""
    return reports.person_trends(movie_star(spark, data_dir), "star")


def genre_year_trend(spark, data_dir):
    """Movies, mean known score and total known gross per genre and release year."""
    return reports.genre_year_trend(movie_star(spark, data_dir))


def rating_mix_by_year(spark, data_dir):
    """Share of each audience rating among a year's rated, dated releases."""
    return reports.rating_mix_by_year(movie_star(spark, data_dir))


def release_month_seasonality(spark, data_dir):
    """Movies, total and mean known gross per calendar month of release."""
    return reports.release_month_seasonality(movie_star(spark, data_dir))


def top_directors_by_gross(spark, data_dir):
    """The ten directors with the highest total known gross."""
    return reports.top_directors_by_gross(movie_star(spark, data_dir))


def frequent_director_star_pairs(spark, data_dir):
    """Director and lead-star pairs with at least three movies together, with their gross."""
    return reports.frequent_director_star_pairs(movie_star(spark, data_dir))


def company_share_by_year(spark, data_dir):
    """Each company's share of the year's total known gross."""
    return reports.company_share_by_year(movie_star(spark, data_dir))


def writer_directors(spark, data_dir):
    """People who direct their own scripts: own scripts, all directed, and the share."""
    return reports.writer_directors(movie_star(spark, data_dir))


def country_genre_cube(spark, data_dir):
    """Movie counts and known gross by country and genre with all subtotals."""
    return reports.country_genre_cube(movie_star(spark, data_dir))


def median_return_by_genre(spark, data_dir):
    """Exact quartiles of the gross-to-budget multiple per genre."""
    return reports.median_return_by_genre(movie_star(spark, data_dir))


def approx_gross_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile of known gross per genre."""
    return reports.approx_gross_quantiles(movie_star(spark, data_dir))


# ------------------------------------------------------------- the movie feed

def movie_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_feed")


def _fresh_movie_warehouse(spark, data_dir, name) -> Warehouse:
    wh = Warehouse(spark, work_dir(spark, name))
    load_star(wh, movie_rows(spark, data_dir), "initial")
    return wh


def append_feed_to_star(spark, data_dir):
    """Load movie_rows, then every feed batch in order; returns the final facts."""
    wh = _fresh_movie_warehouse(spark, data_dir, "append")
    return incremental.append_feed_batches(wh, movie_feed(spark, data_dir))["fact_movies"]


def upsert_movie_facts(spark, data_dir):
    """Load movie_rows, then merge the whole feed by natural key; returns the facts."""
    wh = _fresh_movie_warehouse(spark, data_dir, "upsert")
    return incremental.upsert_feed(wh, movie_feed(spark, data_dir), "feed-upsert")["fact_movies"]


def movie_fact_history(spark, data_dir):
    """Every movie's values over time: the catalogue's, then those of each revision that changes one."""
    return history.fact_history(movie_rows(spark, data_dir), movie_feed(spark, data_dir))


def warehouse_version_diff(spark, data_dir):
    """What the feed changes in the facts, value by value: the version before it against the one after."""
    wh = _fresh_movie_warehouse(spark, data_dir, "versions")
    incremental.upsert_feed(wh, movie_feed(spark, data_dir), "feed-upsert")
    return versions.version_diff(wh.star_at("initial"), wh.star_at("feed-upsert"))


def movie_master_records(spark, data_dir):
    """One best record per movie from catalogue and feed; records without a whole key are written aside."""
    out = work_dir(spark, "master")
    master.master_candidates(movie_rows(spark, data_dir), movie_feed(spark, data_dir)).write.parquet(f"{out}/candidates")
    candidates = spark.read.parquet(f"{out}/candidates")
    candidates.where(~master.has_key(candidates)).write.parquet(f"{out}/set_aside")
    return master.master_records(candidates)


def feed_upsert_audit(spark, data_dir):
    """Upsert the feed; returns how many facts each delivery batch inserted, updated and left unchanged."""
    wh = _fresh_movie_warehouse(spark, data_dir, "audited")
    return feed_effects.audited_upsert(wh, movie_feed(spark, data_dir), "feed-upsert")


def refresh_dashboards_after_feed(spark, data_dir):
    """Upsert the feed, write the dashboards anew, and return the members' figures that changed."""
    wh = _fresh_movie_warehouse(spark, data_dir, "refreshed")
    figures = f"{wh.root}/member_figures"
    member_figures.member_figures(wh.star()["fact_movies"]).write.parquet(figures)
    star = incremental.upsert_feed(wh, movie_feed(spark, data_dir), "feed-upsert")
    reports.write_dashboards(star, f"{wh.root}/dashboards")
    return member_figures.dashboard_changes(spark.read.parquet(figures), wh.star_at("initial"), star)


def top_grossing_over_time(spark, data_dir):
    """The ten highest-grossing movies at the end of each day on which the feed changed something."""
    feed = movie_feed(spark, data_dir)
    days = feed.select(F.col("updated_at").cast("date").alias("day")).distinct()
    return rankings.top_grossing_by_day(movie_fact_history(spark, data_dir), days)


def withdraw_feed_batch(spark, data_dir, batch_no=50):
    """Upsert the feed, take one faulty delivery out again, and return the facts with member names."""
    wh = _fresh_movie_warehouse(spark, data_dir, "withdrawn")
    feed = movie_feed(spark, data_dir)
    incremental.upsert_feed(wh, feed, "feed-upsert")
    return star_plan.named_facts(incremental.withdraw_batch(wh, feed, batch_no, f"without-{batch_no}", "initial"))


def running_column_profile(spark, data_dir):
    """The column profile after each delivery, merged from one stored profile per delivery."""
    store = running_profile.profile_store(spark, work_dir(spark, "profile"))
    running_profile.profile_catalogue(store, movie_rows(spark, data_dir), MOVIE_COLUMNS)
    running_profile.profile_deliveries(store, movie_feed(spark, data_dir), MOVIE_COLUMNS)
    return running_profile.running_profile(store)


def new_dimension_members(spark, data_dir):
    """Dimension members the feed would add to the star loaded from movie_rows."""
    return incremental.new_dimension_members(movie_star(spark, data_dir), movie_feed(spark, data_dir))


# -------------------------------------------------------- collaboration graph

def collaboration_components(spark, data_dir):
    """People grouped into connected clusters of collaborators."""
    from marquee.plans.collaboration import collaboration_components as components
    return components(movie_rows(spark, data_dir))


def collaboration_distance(spark, data_dir):
    """Collaboration steps from the most prolific director."""
    from marquee.plans.collaboration import collaboration_distance as distance
    return distance(movie_rows(spark, data_dir))


def person_influence_rank(spark, data_dir):
    """People ranked by weighted centrality in the collaboration network."""
    from marquee.plans.collaboration import person_influence_rank as influence
    return influence(movie_rows(spark, data_dir))


def impute_missing_gross(spark, data_dir):
    """Facts with gross filled in by a model where it is missing or zero."""
    from marquee.plans.impute import impute_missing_gross as impute
    return impute(movie_star(spark, data_dir))
