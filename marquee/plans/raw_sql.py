"""Reference SQL (DuckDB) for the raw export jobs over movie_lines."""

from marquee.plans.sql_expressions import WS_LITERAL, trim

_FIRST = ("movie_name", "rating_target_audience", "genre", "release_year", "release_date")
_SECOND = ("release_year_and_country", "score", "votes", "director", "writer", "star",
           "country", "budget", "gross", "company", "runtime")

_BODY = f"""
body AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
         FROM movie_lines WHERE line_no <> 1 AND {trim('line')} <> ''),
split AS (SELECT line_id, string_split(text, ',') AS frags FROM body),
pieces AS (
  SELECT line_id, CAST(len(frags) AS INTEGER) AS fragments,
         string_split(nullif(frags[1], ''), ';') AS p1, string_split(nullif(frags[2], ''), ';') AS p2
  FROM split),
named AS (
  SELECT line_id, fragments,
         {", ".join(f"p1[{i + 1}] AS {n}" for i, n in enumerate(_FIRST))},
         {", ".join(f"p2[{i + 1}] AS {n}" for i, n in enumerate(_SECOND))}
  FROM pieces)"""

SPLIT_RAW_LINES_SQL = f"WITH {_BODY} SELECT * FROM named"

RAW_FRAGMENT_COUNTS_SQL = f"""
WITH {_BODY}
SELECT frags[3] AS fragment, count(*) AS rows FROM split
WHERE len(frags) >= 3 AND frags[3] <> '' GROUP BY 1"""

_COMMAS = "(length(line) - length(replace(line, ',', '')) + 1)"
SKIP_MALFORMED_LINES_SQL = f"""
WITH h AS (SELECT file_name, max({_COMMAS}) AS n FROM movie_lines WHERE line_no = 1 GROUP BY 1)
SELECT l.line_id, l.file_name, l.line_no, l.line FROM movie_lines l JOIN h USING (file_name)
WHERE l.line_no <> 1 AND {trim('l.line')} <> '' AND {_COMMAS.replace('line', 'l.line')} <= h.n"""


def _inner(x):
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) >= 2 THEN substring({x}, 2, length({x}) - 2) ELSE '' END)"


def _no_first(x):
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) >= 1 THEN substring({x}, 2) ELSE '' END)"


def _no_last(x):
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) >= 1 THEN left({x}, length({x}) - 1) ELSE '' END)"


_INT_RE = "^[+-]?[0-9]+(_[0-9]+)*$"
_DEC_RE = ("^[+-]?([0-9]+(_[0-9]+)*(\\.([0-9]+(_[0-9]+)*)?)?|\\.[0-9]+(_[0-9]+)*)"
           "([eE][+-]?[0-9]+(_[0-9]+)*)?$")
_SPECIAL_RE = "^[+-]?(?i:inf|infinity|nan)$"


def _is_int(x):
    t = trim(x)
    return f"(regexp_full_match({t}, '{_INT_RE}') AND TRY_CAST(replace({t}, '_', '') AS BIGINT) IS NOT NULL)"


def _is_dec(x):
    t = trim(x)
    return f"(regexp_full_match({t}, '{_DEC_RE}') OR regexp_full_match({t}, '{_SPECIAL_RE}'))"


_FILLED = f"""
stripped AS (
  SELECT line_id, fragments, movie_name, {_inner('rating_target_audience')} AS rating_target_audience,
         {_inner('genre')} AS genre, release_year, {_no_first('release_date')} AS release_date,
         coalesce({_no_last('release_year_and_country')}, 'not mentioned') AS release_year_and_country,
         coalesce(score, '0') AS score, coalesce(votes, '0') AS votes,
         coalesce({_inner('director')}, 'not mentioned') AS director,
         coalesce({_inner('writer')}, 'not mentioned') AS writer,
         coalesce({_inner('star')}, 'not mentioned') AS star,
         coalesce({_inner('country')}, 'not mentioned') AS country,
         coalesce(budget, '0') AS budget,
         coalesce(nullif({_inner('gross')}, ''), '0') AS gross,
         coalesce({_inner('company')}, 'not mentioned') AS company,
         coalesce(runtime, '0') AS runtime
  FROM named),
classified AS (
  SELECT *, CASE WHEN fragments > 3 THEN 'too_many_fields'
                 WHEN (release_year IS NOT NULL AND NOT {_is_int('release_year')}) OR NOT {_is_int('budget')}
                      OR NOT {_is_dec('score')} OR NOT {_is_dec('votes')} OR NOT {_is_dec('gross')}
                 THEN 'bad_number' END AS reason
  FROM stripped)"""

CLEAN_RAW_MOVIE_FILE_SQL = f"""
WITH {_BODY}, {_FILLED}
SELECT line_id, movie_name, rating_target_audience, genre,
       CAST(replace({trim('release_year')}, '_', '') AS BIGINT) AS release_year,
       release_date, release_year_and_country,
       CAST(replace({trim('score')}, '_', '') AS DOUBLE) AS score,
       CAST(replace({trim('votes')}, '_', '') AS DOUBLE) AS votes,
       director, writer, star, country,
       CAST(replace({trim('budget')}, '_', '') AS BIGINT) AS budget,
       CAST(replace({trim('gross')}, '_', '') AS DOUBLE) AS gross,
       company, runtime
FROM classified WHERE reason IS NULL"""

QUARANTINE_RAW_LINES_SQL = f"""
WITH {_BODY}, {_FILLED}
SELECT l.line_id, l.file_name, l.line_no, l.line, c.reason
FROM classified c JOIN movie_lines l USING (line_id) WHERE c.reason IS NOT NULL"""

__all__ = ["SPLIT_RAW_LINES_SQL", "RAW_FRAGMENT_COUNTS_SQL", "SKIP_MALFORMED_LINES_SQL",
           "CLEAN_RAW_MOVIE_FILE_SQL", "QUARANTINE_RAW_LINES_SQL", "WS_LITERAL"]
