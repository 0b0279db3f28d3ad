"""Reference SQL (DuckDB) for the feed jobs, stated over the whole movie_feed table."""

from marquee.plans.sql_expressions import clean

_KEY = f"{clean('movie_name')} AS k1, {clean('director')} AS k2, {clean('release_date')} AS k3"

_LATE = """
marks AS (SELECT batch_no, max(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 24 HOURS AS watermark
          FROM (SELECT batch_no, max(updated_at) AS m FROM movie_feed GROUP BY 1)),
flagged AS (SELECT f.*, k.watermark, f.updated_at < k.watermark AS late
            FROM movie_feed f JOIN marks k USING (batch_no))"""

FEED_LATE_ROWS_SQL = f"""
WITH {_LATE}
SELECT DISTINCT feed_row, batch_no, updated_at, watermark FROM flagged WHERE late"""

FEED_ARRIVALS_PER_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, arrived_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT feed_row) AS distinct_rows
FROM movie_feed GROUP BY 1, 2"""

FEED_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM movie_feed"

FEED_CHANGES_PER_WINDOW_SQL = f"""
WITH {_LATE},
kept AS (SELECT DISTINCT feed_row, updated_at, {_KEY} FROM flagged WHERE late IS NOT TRUE)
SELECT time_bucket(INTERVAL 6 HOUR, updated_at) AS window_start, count(DISTINCT feed_row) AS revisions,
       count(DISTINCT (k1, k2, k3)) AS movies
FROM kept GROUP BY 1"""

FEED_SLIDING_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT feed_row, updated_at, {_KEY} FROM movie_feed),
w AS (SELECT time_bucket(INTERVAL 6 HOUR, updated_at) - INTERVAL (6 * k) HOUR AS window_start, *
      FROM d, range(4) t(k))
SELECT window_start, count(DISTINCT feed_row) AS revisions, count(DISTINCT (k1, k2, k3)) AS movies
FROM w GROUP BY 1"""

FEED_LATEST_REVISION_SQL = f"""
WITH d AS (SELECT DISTINCT feed_row, batch_no, updated_at, {_KEY} FROM movie_feed),
r AS (SELECT *, row_number() OVER (PARTITION BY k1, k2, k3
                                   ORDER BY updated_at DESC, batch_no DESC, feed_row DESC) AS rn,
             count(*) OVER (PARTITION BY k1, k2, k3) AS revisions FROM d)
SELECT k1 AS movie_name, k2 AS director, k3 AS release_label, feed_row, updated_at, batch_no, revisions
FROM r WHERE rn = 1"""

FEED_REVISION_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT feed_row, arrived_at, {_KEY} FROM movie_feed),
g AS (SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL
                       OR arrived_at - lag(arrived_at) OVER w >= INTERVAL 2 HOUR THEN 1 ELSE 0 END AS starts
      FROM d WINDOW w AS (PARTITION BY k1, k2, k3 ORDER BY arrived_at, feed_row)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY k1, k2, k3 ORDER BY arrived_at, feed_row
                                  ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT k1 AS movie_name, k2 AS director, k3 AS release_label, min(arrived_at) AS session_start,
       max(arrived_at) AS session_end, count(*) AS revisions
FROM s GROUP BY k1, k2, k3, session"""
