"""Reference SQL (DuckDB) for the feed loads, stated over member names.

Text-dimension ids are free, so the appended and upserted fact tables are
stated with names in place of those ids (as ``star_denormalized`` shows a
star); movie_id and the date label are fixed by the rules.
"""

from marquee.plans.sql_expressions import MOVIE_TEXT, clean, star_ctes

_COLS = ", ".join(MOVIE_TEXT)

_APPEND_ROWS = f"""
allrows AS (SELECT 0 AS b, src_row AS r, {_COLS} FROM movie_rows
            UNION ALL SELECT batch_no AS b, feed_row AS r, {_COLS} FROM movie_feed)"""

APPENDED_FACTS_BY_NAME_SQL = f"""
WITH {_APPEND_ROWS}, {star_ctes('allrows', 'b, r')}
SELECT movie_id, movie_name, genre_name, rating_code, country_name, company_name, director,
       writer, star, release_label, full_date, score, votes, budget, gross, runtime
FROM dated"""

APPENDED_DATE_IDS_SQL = f"""
WITH {_APPEND_ROWS},
firsts AS (SELECT {clean('release_date')} AS release_label, min((b, r)) AS f FROM allrows
           WHERE {clean('release_date')} IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY f) AS date_id, release_label FROM firsts"""

_FEED_KEYED = f"""
feed AS (SELECT feed_row, batch_no, updated_at, {_COLS},
                {clean('movie_name')} AS k_name, {clean('director')} AS k_dir,
                {clean('release_date')} AS k_label FROM movie_feed),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k_name, k_dir, k_label
                                    ORDER BY updated_at DESC, batch_no DESC, feed_row DESC) AS w FROM feed)
            WHERE w = 1)"""

UPSERTED_FACTS_BY_NAME_SQL = f"""
WITH {star_ctes()},
{_FEED_KEYED},
wfacts AS (SELECT feed_row, k_name, k_dir, k_label, {_COLS} FROM winners),
{star_ctes('wfacts', 'feed_row').replace('facts AS', 'wf AS', 1).replace('FROM facts', 'FROM wf').replace('labels AS', 'wlabels AS').replace('FROM labels', 'FROM wlabels').replace('dates AS', 'wdates AS').replace('dated AS', 'wdated AS').replace('LEFT JOIN dates', 'LEFT JOIN wdates')},
wkeyed AS (SELECT w.*, f.k_name, f.k_dir, f.k_label, f.feed_row
           FROM wdated w JOIN (SELECT row_number() OVER (ORDER BY feed_row) AS movie_id, k_name, k_dir,
                                      k_label, feed_row FROM wfacts) f USING (movie_id)),
matched AS (SELECT d.movie_id, w.* EXCLUDE (movie_id, k_name, k_dir, k_label, feed_row)
            FROM dated d JOIN wkeyed w ON d.movie_name IS NOT DISTINCT FROM w.k_name
              AND d.director IS NOT DISTINCT FROM w.k_dir AND d.release_label IS NOT DISTINCT FROM w.k_label),
untouched AS (SELECT d.* FROM dated d WHERE NOT EXISTS (SELECT 1 FROM winners w
              WHERE d.movie_name IS NOT DISTINCT FROM w.k_name AND d.director IS NOT DISTINCT FROM w.k_dir
                AND d.release_label IS NOT DISTINCT FROM w.k_label)),
fresh AS (SELECT w.* FROM wkeyed w WHERE NOT EXISTS (SELECT 1 FROM dated d
              WHERE d.movie_name IS NOT DISTINCT FROM w.k_name AND d.director IS NOT DISTINCT FROM w.k_dir
                AND d.release_label IS NOT DISTINCT FROM w.k_label)),
newfacts AS (SELECT (SELECT count(*) FROM movie_rows) + row_number() OVER (ORDER BY feed_row) AS movie_id,
                    * EXCLUDE (movie_id, k_name, k_dir, k_label, feed_row) FROM fresh),
result AS (SELECT movie_id, movie_name, genre_name, rating_code, country_name, company_name, director,
                  writer, star, release_label, full_date, score, votes, budget, gross, runtime FROM untouched
           UNION ALL SELECT movie_id, movie_name, genre_name, rating_code, country_name, company_name,
                  director, writer, star, release_label, full_date, score, votes, budget, gross, runtime FROM matched
           UNION ALL SELECT movie_id, movie_name, genre_name, rating_code, country_name, company_name,
                  director, writer, star, release_label, full_date, score, votes, budget, gross, runtime FROM newfacts)
SELECT * FROM result"""

_DIMS = (("genre", ("genre",)), ("rating", ("rating_target_audience",)), ("country", ("country",)),
         ("company", ("company",)), ("person", ("director", "writer", "star")), ("date", ("release_date",)))


def _pairs(source: str, with_batch: bool) -> str:
    b = ", batch_no" if with_batch else ""
    return " UNION ALL ".join(f"SELECT '{d}' AS dimension, {clean(c)} AS member{b} FROM {source}"
                              for d, cols in _DIMS for c in cols)


NEW_DIMENSION_MEMBERS_SQL = f"""
WITH f AS ({_pairs('movie_feed', True)}), base AS ({_pairs('movie_rows', False)})
SELECT dimension, member, CAST(min(batch_no) AS INTEGER) AS first_batch FROM f
WHERE member IS NOT NULL AND (dimension, member) NOT IN (SELECT (dimension, member) FROM base
                                                         WHERE member IS NOT NULL)
GROUP BY 1, 2"""
