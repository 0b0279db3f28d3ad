"""Read the raw movie export without loss, as 15 typed fields.

The fields of a line are separated by ';'.  Splitting the lines at commas
(see ``marquee.plans.raw``) cuts off what follows a missing or extra comma;
here a quoted field keeps its commas and semicolons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import to_float, to_int, to_int32, trim_whitespace

FIELDS = ("name", "rating", "genre", "year", "released", "score", "votes", "director", "writer", "star",
          "country", "budget", "gross", "company", "runtime")
TYPED = {"year": to_int32, "score": to_float, "votes": to_int, "budget": to_int, "gross": to_int, "runtime": to_int32}
#: A quoted field, in which a doubled quote means one, or anything without a leading quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"][^;]*+|)'
_LINE = rf"\A(?:;{_FIELD}){{1,{len(FIELDS)}}}\z"


def split_fields(lines: DataFrame) -> DataFrame:
    """The records of raw lines (line_id, file_name, line_no, line): line_id, line, fields.

    Each file's first line and blank lines hold no record.  ``fields`` is null
    for malformed lines: those with too many fields, an unclosed quote, or
    text between a closing quote and the next separator.
    """
    # a separator in front makes all fields alike, empty ones included
    record = F.concat(F.lit(";"), F.rtrim(F.regexp_replace("line", r"\r\z", ""), F.lit(",")))
    rows = lines.where("line_no != 1").select("line_id", "line", record.alias("record"))
    found = F.regexp_extract_all("record", F.lit(f";({_FIELD})"), F.lit(1))
    return (rows.where(trim_whitespace(F.substr("record", F.lit(2))) != "")
            .select("line_id", "line", F.when(F.col("record").rlike(_LINE), found).alias("fields")))


def typed_records(split: DataFrame) -> DataFrame:
    """line_id and the 15 fields of well-formed records; absent and empty fields are null."""
    def value(i: int):
        text = F.get("fields", F.lit(i))
        inner = F.replace(F.substr(text, F.lit(2), F.char_length(text) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(text.startswith('"'), inner).otherwise(text), F.lit(""))

    texts = split.where("fields is not null").select("line_id", *[value(i).alias(n) for i, n in enumerate(FIELDS)])
    return texts.select("line_id", *[TYPED[n](n).alias(n) if n in TYPED else n for n in FIELDS])


def malformed_lines(split: DataFrame) -> DataFrame:
    """The lines that hold no readable record, unchanged."""
    return split.where("fields is null").select("line_id", "line")


def as_movie_rows(records: DataFrame) -> DataFrame:
    """Records under the names of the cleaned movie file, all text, with line_id as src_row."""
    names = {"name": "movie_name", "rating": "rating_target_audience", "year": "release_year", "released": "release_date"}
    return records.select(F.col("line_id").alias("src_row"),
                          *[F.col(n).cast("string").alias(names.get(n, n)) for n in FIELDS])
