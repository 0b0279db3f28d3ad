"""What the feed does to the facts over time, on rows made up for the tests and against reference SQL."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.sequences import with_neighbour
from marquee.plans import feed_effects, history, history_sql, master, member_figures
from marquee.plans.schema import MOVIE_COLUMNS
from marquee.sources.warehouse import Warehouse, load_star
from oracle import diff, duck, rows_of_duck, rows_of_spark

TEXTS = ", ".join(f"{c} string" for c in MOVIE_COLUMNS)
BASE = {"movie_name": "Dawn", "director": "Ann Lee", "release_date": "2001-02-03", "release_year": "2001", "genre": "Drama",
        "rating_target_audience": "R", "score": "6.0", "votes": "10", "gross": "100"}


def catalogue(spark, *rows):
    return spark.createDataFrame([(i, *[{**BASE, **r}.get(c) for c in MOVIE_COLUMNS]) for i, r in enumerate(rows, 1)],
                                 f"src_row bigint, {TEXTS}")


def delivered(spark, *rows):
    """Feed rows from (feed_row, batch_no, hour of the change, changed columns)."""
    return spark.createDataFrame(
        [(n, b, datetime(2026, 3, 1, h), datetime(2026, 3, 2, h), *[{**BASE, **r}.get(c) for c in MOVIE_COLUMNS])
         for n, b, h, r in rows],
        f"feed_row bigint, batch_no int, updated_at timestamp_ntz, arrived_at timestamp_ntz, {TEXTS}")


def loaded(spark, tmp_path, rows):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_star(wh, rows, "initial")
    return wh


def test_history_merges_equal_neighbours_and_ignores_delivery_order(spark):
    rows = catalogue(spark, {"gross": "90"}, {}, {"movie_name": None, "director": "nan"})
    feed = delivered(spark, (5, 3, 1, {}), (1, 1, 4, {"gross": "300"}), (2, 1, 2, {"gross": "200"}), (2, 1, 2, {"gross": "200"}),
                     (3, 2, 2, {"gross": "250"}), (4, 2, 5, {"gross": "300.0"}), (6, 3, 1, {"movie_name": "Dusk"}))
    found = sorted((r.movie_name or "", r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current, r.gross)
                   for r in history.fact_history(rows, feed).collect() if r.movie_name != "Dawn")
    assert found == [("", None, None, True, 100), ("Dusk", 1, None, True, 100)]
    dawn = history.fact_history(rows, feed).where("movie_name = 'Dawn'").orderBy("valid_from").collect()
    # the revision of hour 1 says what the catalogue says, that of hour 5 what the one of hour 4 says
    assert [(r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour, r.gross) for r in dawn] == [
        (None, 2, 100), (2, 4, 250), (4, None, 300)]
    then = history.values_at(history.fact_history(rows, feed), F.lit(datetime(2026, 3, 1, 3)).cast("timestamp_ntz"))
    assert then.where("movie_name = 'Dawn'").first().gross == 250


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_reference_sql(spark, data_root, folder):
    path = str(data_root / folder)
    assert not diff(rows_of_spark(jobs.movie_fact_history(spark, path)),
                    rows_of_duck(duck(path), history_sql.MOVIE_FACT_HISTORY_SQL))


def test_neighbours_of_one_hot_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")).alias("k"),
                                    (F.col("id") * 7919 % 5003).alias("at"))
    values = {}
    for r in rows.collect():
        values.setdefault(r.k, []).append(r["at"])
    for after, step in ((False, -1), (True, 1)):
        found = with_neighbour(rows, ["k"], "at", {"near": "at"}, after=after).collect()
        assert len(found) == 5000
        places = {k: {v: i for i, v in enumerate(sorted(v))} for k, v in values.items()}
        for r in found:
            place, ordered = places[r.k][r["at"]] + step, sorted(values[r.k]) if r.k != "hot" else None
            if r.k == "hot":
                assert (r.near is None) == (not 0 <= place < len(values["hot"])) and (r.near is None or places["hot"][r.near] == place)
            else:
                assert r.near is None and len(ordered) == 1


def test_version_diff_matches_reference_sql(spark, small_dir):
    assert not diff(rows_of_spark(jobs.warehouse_version_diff(spark, small_dir)),
                    rows_of_duck(duck(small_dir), history_sql.WAREHOUSE_VERSION_DIFF_SQL))


def test_master_record_takes_the_newest_value_of_each_column(spark):
    rows = catalogue(spark, {"movie_name": "CAFÉ  Noir", "director": "Zoë Ek", "company": "Old House", "votes": "7"},
                     {"movie_name": "Cafe noir", "director": "zoe ek", "company": "not mentioned", "votes": "0"},
                     {"director": "not mentioned"}, {"release_year": "99999999999"}, {"movie_name": " "})
    feed = delivered(spark, (1, 1, 3, {"movie_name": "Café Noir", "director": "ZOE EK", "gross": "0", "genre": "Crime"}),
                     (1, 1, 3, {"movie_name": "Café Noir", "director": "ZOE EK", "gross": "0", "genre": "Crime"}),
                     (2, 2, 2, {"movie_name": "Cafe Noir", "director": "Zoe Ek", "gross": "500", "genre": "Drama"}))
    candidates = master.master_candidates(rows, feed)
    assert candidates.where(~master.has_key(candidates)).count() == 3
    found = master.master_records(candidates).collect()
    assert len(found) == 1
    r = found[0]
    assert (r.title_key, r.director_key, r.release_year, r.records) == ("cafe noir", "zoe ek", 2001, 4)
    assert (r.movie_name, r.company, r.votes, r.gross, r.genre, r.writer) == ("Café Noir", "Old House", 10, 500, "Crime", None)
    assert str(r.full_date) == "2001-02-03"


def test_audit_counts_each_batch_and_is_recorded_once(spark, tmp_path):
    wh = loaded(spark, tmp_path, catalogue(spark, {}, {"gross": "120"}, {"movie_name": "Noon"}))
    feed = delivered(spark, (1, 1, 5, {"gross": "120"}), (2, 1, 1, {"movie_name": "Dusk"}), (2, 1, 1, {"movie_name": "Dusk"}),
                     (3, 2, 4, {"gross": "999"}),  # older than what batch 1 has set
                     (4, 3, 6, {"gross": "130"}), (5, 3, 6, {"movie_name": "Dusk"}))
    for _ in range(2):
        found = sorted(map(tuple, feed_effects.audited_upsert(wh, feed, "feed").collect()))
        # two facts share the key of Dawn: batch 1 changes one of them, batch 3 both
        assert found == [(1, 2, 1, 1, 1), (2, 1, 0, 0, 2), (3, 2, 0, 2, 1)]
    assert wh.star()["fact_movies"].count() == 3 + sum(r[2] for r in found)


def test_versions_are_told_apart_by_digests(spark):
    columns = ", ".join(f"{c} {'double' if c == 'score' else 'string'}" for c in history.VERSION_COLUMNS)
    blank = [None] * len(history.VERSION_COLUMNS)
    at = history.VERSION_COLUMNS.index("score")
    texts = [["a", *blank[1:]], [None, "a", *blank[2:]], blank]  # the same text in another column is another version
    zeros = [[*blank[:at], z, *blank[at + 1:]] for z in (0.0, -0.0)]
    rows = spark.createDataFrame([(v,) for v in map(tuple, texts + zeros)], f"v struct<{columns.replace(' ', ':').replace(',:', ',')}>")
    digests = [bytes(r[0]) for r in rows.select(history._digest("v")).collect()]
    assert len(set(digests[:4])) == 4 and digests[3] == digests[4] and len(digests[0]) == 16
