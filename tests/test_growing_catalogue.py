"""Misspelt names, files without row numbers and running profiles, against plain Python."""

import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions.text import WHITESPACE
from marquee.operators.spelling import one_letter_pairs
from marquee.plans import running_profile
from marquee.plans.schema import MOVIE_COLUMNS
from marquee.sources.csv import scan_csv, scan_csv_in_order, scan_csv_skip_bad_lines, write_csv_in_order


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def clean(value):
    text = None if value is None else value.strip(WHITESPACE)
    return None if text is None or text.lower() in ("", "nan") else text


def test_pairs_equal_comparing_all_names(spark):
    rng = random.Random(5)
    names = {"".join(rng.choice("ab é😀") for _ in range(rng.randrange(0, 6))) for _ in range(400)} | {"x" * 3000, "x" * 2999}
    df = spark.createDataFrame([(n, len(n)) for n in names] + [(None, 0)], "n string, v bigint")
    expected = Counter((a, b, len(a), len(b)) for a in names for b in names if a < b and one_letter_apart(a, b))
    assert Counter(map(tuple, one_letter_pairs(df, "n", "v").collect())) == expected and len(expected) > 500
    assert one_letter_pairs(df.where("false"), "n", "v").count() == 0


def test_the_index_of_letters_is_never_broadcast(spark):
    names = spark.createDataFrame([("ada lum", 1), ("ada lom", 2)], "n string, v long")
    plan = one_letter_pairs(names, "n", "v")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspelt_names_of_the_catalogue(spark, data_root, folder):
    def form(name):
        bare = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
        return " ".join(bare.casefold().split())

    path, rows = str(data_root / folder), Counter()
    for r in jobs.movie_rows(spark, path).select("director", "writer", "star").collect():
        rows.update({form(n) for n in map(clean, r) if n is not None and n != "not mentioned"})
    rests = defaultdict(set)
    for n in rows:
        for key in (n, *(n[:i] + n[i + 1:] for i in range(len(n)))):
            rests[key].add(n)
    expected = {(a, b, rows[a], rows[b]) for group in rests.values() for a in group for b in group
                if a < b and one_letter_apart(a, b)}
    found = jobs.misspelt_person_names(spark, path).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_records_are_numbered_in_file_order_however_files_are_read(spark, tmp_path):
    values = ["a,b", 'say "hi"', "two\nlines", "return\r\nand line", " NA ", "N/A", "", None, "\\", "\\\"", "k", "#x", "'", "ends\r", " "]
    rows = [(i * 3, f"k{i}" if i % 7 else "k", values[i % len(values)], values[i * 7 % 11]) for i in range(2000)]
    rows[500] = (1500, "k", "v", "w")  # a record equal to the header
    df = spark.createDataFrame(rows, "src_row bigint, k string, v string, w string").repartition(5)
    path = str(tmp_path / "files")
    write_csv_in_order(df, path, "src_row", files=6)
    gone = {"N/A", ""}
    expected = [(i, *(None if c in gone else c for c in r[1:])) for i, r in enumerate(rows, 1)]
    for n, size in enumerate(("128m", "4k")):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = scan_csv_in_order(spark, path, str(tmp_path / f"staged{n}"), "src_row").orderBy("src_row").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [tuple(r) for r in found] == expected


def test_long_records_are_dropped_and_header_copies_kept(spark, tmp_path):
    source = tmp_path / "in.csv"
    source.write_text('a,b\n1,x\n2,"y,z"\n3,x,\n4\na,b\n5,"q\nr",s\n6,"q\nr"\n')
    found = scan_csv_in_order(spark, str(source), str(tmp_path / "staged"), "n").orderBy("n").collect()
    assert [tuple(r) for r in found] == [(1, "1", "x"), (2, "2", "y,z"), (3, "4", None), (4, "a", "b"), (5, "6", "q\nr")]
    source.write_text("a,b\n1,x\na,b\n2,y,z\n")
    assert sorted(map(tuple, scan_csv_skip_bad_lines(spark, str(source)).collect())) == [("1", "x"), ("a", "b")]


def test_scan_infers_types_on_request(spark, tmp_path):
    source = tmp_path / "in.csv"
    source.write_text("a,b,c\n1,1.5,x\nNA,2,7\n3,,\n")
    found = scan_csv(spark, str(source), infer=True)
    assert [t for _, t in found.dtypes] == ["bigint", "double", "string"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1.5, "x"), (3, None, None), (None, 2.0, "7")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_from_files_equals_star_from_rows(spark, data_root, folder):
    from marquee.operators.profiling import MISSING_VALUES
    from marquee.plans.star import build_star, named_facts
    path = str(data_root / folder)
    rows = jobs.movie_rows(spark, path)
    known = rows.select("src_row", *[F.when(~F.col(c).isin(*MISSING_VALUES), F.col(c)).alias(c) for c in MOVIE_COLUMNS])
    expected = sorted(map(tuple, named_facts(build_star(known)).collect()))
    found = jobs.load_star_from_csv(spark, path)
    assert found.columns[:6] == ["movie_id", "movie_name", "genre", "rating", "country", "company"]
    assert [str(r) for r in sorted(map(tuple, found.collect()))] == [str(r) for r in expected]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_profile_stays_near_exact_counts(spark, data_root, folder):
    path = str(data_root / folder)
    found = {(r.batch_no, r.column_name): r for r in jobs.running_column_profile(spark, path).collect()}
    feed = {r.feed_row: r for r in jobs.movie_feed(spark, path).collect()}
    batches = defaultdict(list)
    for r in feed.values():
        batches[r.batch_no].append(r)
    assert len(found) == 16 * len(batches)
    rows = jobs.movie_rows(spark, path).collect()
    seen = {c: Counter(clean(r[c]) for r in rows) for c in MOVIE_COLUMNS}
    for batch in sorted(batches):
        for c in MOVIE_COLUMNS:
            seen[c].update(clean(r[c]) for r in batches[batch])
            r, exact = found[batch, c], len(seen[c].keys() - {None})
            assert (r.rows, r.missing) == (sum(seen[c].values()), seen[c][None])
            assert abs(r.distinct_values - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_profiled_batches_are_neither_read_nor_counted_again(spark, tmp_path):
    store = running_profile.profile_store(spark, str(tmp_path / "profiles"))
    first = spark.createDataFrame([("x",), (None,)], "a string")
    feed = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (2, 1, "y"), (3, 3, " ")], "feed_row bigint, batch_no int, a string")
    late = spark.createDataFrame([(4, 2, "z")], feed.schema)
    for _ in range(2):
        running_profile.profile_catalogue(store, first, ["a"])
        running_profile.profile_deliveries(store, feed, ["a"])
    assert sorted(map(tuple, running_profile.running_profile(store).collect())) == [(1, "a", 4, 1, 2), (3, "a", 5, 2, 2)]
    # rows that cannot be read show that a known batch is skipped
    broken = feed.withColumn("a", F.raise_error(F.lit("read again")).cast("string"))
    running_profile.profile_deliveries(store, broken.unionByName(late), ["a"])
    assert sorted(map(tuple, running_profile.running_profile(store).collect())) == [
        (1, "a", 4, 1, 2), (2, "a", 5, 1, 3), (3, "a", 6, 2, 3)]
