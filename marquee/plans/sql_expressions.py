"""DuckDB expressions for the cleaning rules, used by the reference SQL.

The reference SQL states what several jobs return, written independently
of the Spark code, and the tests compare the two over the same tables.
These helpers return SQL text for one column expression.
"""

from __future__ import annotations

from marquee.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES
from marquee.functions.numbers import DECIMAL_NUMERAL, PLAIN_NUMERAL
from marquee.functions.text import WHITESPACE

WS_LITERAL = "'" + WHITESPACE + "'"
WS_CLASS = "[" + WHITESPACE.replace("\n", "\\n").replace("\t", "\\t").replace("\r", "\\r") + "]"


def trim(x: str) -> str:
    return f"trim({x}, {WS_LITERAL})"


def clean(x: str) -> str:
    return f"(CASE WHEN lower({trim(x)}) IN ('', 'nan') THEN NULL ELSE {trim(x)} END)"


def to_float(x: str) -> str:
    t = trim(x)
    v = f"TRY_CAST(replace({t}, '_', '') AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_NUMERAL}') AND isfinite({v}) "
            f"THEN {v} END)")


def to_int(x: str) -> str:
    f = to_float(f"replace({x}, ',', '')")
    return (f"(CASE WHEN {f} >= -9.223372036854775808e18 AND {f} < 9.223372036854775808e18 "
            f"THEN CAST(trunc({f}) AS BIGINT) END)")


def to_int32(x: str) -> str:
    v = to_int(x)
    return f"(CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


def flat_float(x: str) -> str:
    t = trim(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMERAL}') AND isfinite({v}) THEN {v} END)"


def flat_int(x: str, kind: str) -> str:
    r = f"round_even({flat_float(x)}, 0)"
    if kind == "INTEGER":
        return f"(CASE WHEN {r} BETWEEN -2147483648 AND 2147483647 THEN CAST({r} AS INTEGER) END)"
    return (f"(CASE WHEN {r} >= -9.223372036854775808e18 AND {r} < 9.223372036854775808e18 "
            f"THEN CAST({r} AS BIGINT) END)")


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _make_date(y: str, m: str, d: str) -> str:
    return (f"(CASE WHEN TRY_CAST({y} AS INTEGER) >= 1 AND {m} IS NOT NULL THEN TRY_CAST("
            f"lpad({y}, 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' || lpad({d}, 2, '0')"
            f" AS DATE) END)")


def parse_date(label: str) -> str:
    """The date a release label denotes, or NULL (first matching layout wins)."""
    s = f"regexp_replace({label}, '{WS_CLASS}+', ' ', 'g')"
    named = "^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dmy = "^([0-9]{1,2})-([A-Za-z]+)-([0-9]{4})$"
    slashed = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

    def g(p, i):
        return f"regexp_extract({s}, '{p}', {i})"

    def month(lst, p, i):
        return f"nullif(list_position({_list(lst)}, lower({g(p, i)})), 0)"

    cands = [
        f"CASE WHEN regexp_full_match({s}, '{named}') THEN {_make_date(g(named, 3), month(MONTH_NAMES, named, 1), g(named, 2))} END",
        f"CASE WHEN regexp_full_match({s}, '{named}') THEN {_make_date(g(named, 3), month(MONTH_ABBREVIATIONS, named, 1), g(named, 2))} END",
        f"CASE WHEN regexp_full_match({s}, '{iso}') THEN {_make_date(g(iso, 1), g(iso, 2), g(iso, 3))} END",
        f"CASE WHEN regexp_full_match({s}, '{dmy}') THEN {_make_date(g(dmy, 3), month(MONTH_ABBREVIATIONS, dmy, 2), g(dmy, 1))} END",
        f"CASE WHEN regexp_full_match({s}, '{slashed}') THEN {_make_date(g(slashed, 3), g(slashed, 1), g(slashed, 2))} END",
    ]
    return "coalesce(" + ", ".join(cands) + ")"


MOVIE_TEXT = ("movie_name", "rating_target_audience", "genre", "release_year", "release_date",
              "release_year_and_country", "score", "votes", "director", "writer", "star",
              "country", "budget", "gross", "company", "runtime")


def star_ctes(source: str = "movie_rows", order_col: str = "src_row") -> str:
    """CTEs ``facts`` (one row per input row, names instead of ids) and
    ``dates`` (one row per label with its parsed parts) describing the star."""
    return f"""
facts AS (
  SELECT row_number() OVER (ORDER BY {order_col}) AS movie_id,
         {clean('movie_name')} AS movie_name,
         {clean('genre')} AS genre_name,
         {clean('rating_target_audience')} AS rating_code,
         {clean('country')} AS country_name,
         {clean('company')} AS company_name,
         {clean('director')} AS director,
         {clean('writer')} AS writer,
         {clean('star')} AS star,
         {clean('release_date')} AS release_label,
         {to_float('score')} AS score,
         {to_int('votes')} AS votes,
         {to_int('budget')} AS budget,
         {to_int('gross')} AS gross,
         {to_int32('runtime')} AS runtime
  FROM {source}),
labels AS (SELECT DISTINCT release_label FROM facts WHERE release_label IS NOT NULL),
dates AS (
  SELECT release_label, full_date,
         CAST(year(full_date) AS INTEGER) AS release_year,
         CAST(month(full_date) AS INTEGER) AS release_month,
         CAST(day(full_date) AS INTEGER) AS release_day,
         CAST(quarter(full_date) AS INTEGER) AS quarter
  FROM (SELECT release_label, {parse_date('release_label')} AS full_date FROM labels)),
dated AS (SELECT f.*, d.full_date, d.release_year, d.release_month, d.quarter
          FROM facts f LEFT JOIN dates d USING (release_label))"""
