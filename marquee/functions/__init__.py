"""Column expressions used by the cleaning and loading jobs.

Every function here takes and returns a ``Column`` built from Spark's
built-in functions, so the work stays inside whole-stage code generation.
"""

from marquee.functions.text import (
    WHITESPACE,
    clean_text,
    fill_missing,
    strip_enclosing_chars,
    strip_first_char,
    strip_last_char,
    trim_whitespace,
)
from marquee.functions.numbers import (
    flat_float,
    flat_integer,
    is_decimal_literal,
    is_integer_literal,
    strict_bigint,
    strict_double,
    to_float,
    to_int,
    to_int32,
)
from marquee.functions.dates import date_parts, parse_date, repair_release_label

__all__ = [
    "WHITESPACE", "clean_text", "fill_missing", "strip_enclosing_chars", "strip_first_char",
    "strip_last_char", "trim_whitespace", "flat_float", "flat_integer", "is_decimal_literal",
    "is_integer_literal", "strict_bigint", "strict_double", "to_float", "to_int", "to_int32",
    "date_parts", "parse_date", "repair_release_label",
]
