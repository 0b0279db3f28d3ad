"""Reference SQL (DuckDB) for the history of movie values and for comparing fact versions."""

from marquee.plans.incremental_sql import UPSERTED_FACTS_BY_NAME_SQL
from marquee.plans.sql_expressions import clean, star_ctes, to_float, to_int, to_int32

_VALUES = {"genre": clean("genre"), "rating": clean("rating_target_audience"), "country": clean("country"),
           "company": clean("company"), "writer": clean("writer"), "star": clean("star"), "score": to_float("score"),
           "votes": to_int("votes"), "budget": to_int("budget"), "gross": to_int("gross"), "runtime": to_int32("runtime")}
_KEYS = {"movie_name": clean("movie_name"), "director": clean("director"), "release_label": clean("release_date")}
_SELECTED = ", ".join(f"{x} AS {c}" for c, x in {**_KEYS, **_VALUES}.items())
_STRUCT = "{" + ", ".join(f"'{c}': {c}" for c in _VALUES) + "}"

MOVIE_FACT_HISTORY_SQL = f"""
WITH catalogue AS (SELECT {_SELECTED}, CAST(NULL AS TIMESTAMP) AS valid_from, src_row FROM movie_rows),
feed AS (SELECT {_SELECTED}, updated_at AS valid_from, batch_no, feed_row FROM movie_feed),
versions AS (
  SELECT * EXCLUDE (src_row, w) FROM (SELECT *, row_number() OVER (
      PARTITION BY {', '.join(_KEYS)} ORDER BY src_row DESC) AS w FROM catalogue) WHERE w = 1
  UNION ALL
  SELECT * EXCLUDE (batch_no, feed_row, w) FROM (SELECT *, row_number() OVER (
      PARTITION BY {', '.join(_KEYS)}, valid_from ORDER BY batch_no DESC, feed_row DESC) AS w FROM feed) WHERE w = 1),
compared AS (SELECT *, {_STRUCT} AS v, lag({_STRUCT}) OVER o AS before, row_number() OVER o AS n FROM versions
             WINDOW o AS (PARTITION BY {', '.join(_KEYS)} ORDER BY valid_from NULLS FIRST)),
closed AS (SELECT *, lead(valid_from) OVER (PARTITION BY {', '.join(_KEYS)} ORDER BY valid_from NULLS FIRST) AS valid_to
           FROM compared WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT {', '.join(_KEYS)}, valid_from, valid_to, valid_to IS NULL AS is_current, {', '.join(_VALUES)} FROM closed"""

_TEXTS = ("movie_name", "genre_name", "rating_code", "country_name", "company_name", "director", "writer", "star",
          "release_label")
_NUMBERS = ("score", "votes", "budget", "gross", "runtime")


def _cell(name: str) -> str:
    text, number = (f"o.{name}, n.{name}", "NULL, NULL") if name in _TEXTS else ("NULL, NULL", f"o.{name}, n.{name}")
    return f"""SELECT coalesce(o.movie_id, n.movie_id), '{name}',
       CASE WHEN o.movie_id IS NULL THEN 'added' WHEN n.movie_id IS NULL THEN 'removed' ELSE 'changed' END, {text}, {number}
FROM old_facts o FULL JOIN new_facts n ON o.movie_id = n.movie_id
WHERE o.movie_id IS NULL OR n.movie_id IS NULL OR o.{name} IS DISTINCT FROM n.{name}"""


WAREHOUSE_VERSION_DIFF_SQL = f"""
WITH {star_ctes()}, old_facts AS (SELECT * FROM dated), new_facts AS ({UPSERTED_FACTS_BY_NAME_SQL})
{' UNION ALL '.join(map(_cell, (*_TEXTS, *_NUMBERS)))}"""

_SAME_MOVIE = " AND ".join(f"r.{c} IS NOT DISTINCT FROM p.{c}" for c in _KEYS)
TOP_GROSSING_OVER_TIME_SQL = f"""
WITH history AS ({MOVIE_FACT_HISTORY_SQL}),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS day_before
         FROM (SELECT DISTINCT CAST(updated_at AS DATE) AS day FROM movie_feed)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY gross DESC,
                                        {', '.join(f'{c} NULLS FIRST' for c in _KEYS)}) AS rank
           FROM days JOIN history ON (valid_from IS NULL OR valid_from < day + INTERVAL 1 DAY)
                                 AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
           WHERE gross <> 0 QUALIFY rank <= 10)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, {', '.join(f'r.{c}' for c in _KEYS)}, r.gross,
       CAST(p.rank AS INTEGER) AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.day = r.day_before AND {_SAME_MOVIE}"""
