"""Release-date parsing expressions.

A label parses when it matches one of five layouts as a whole, tried in
order; the first that yields a real calendar date wins.  Parsing is built
from regular expressions and ``try_cast`` so it never throws and runs in
generated code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE_CLASS, _col, clean_text

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
)

# The accepted layouts, in the order they are tried; a space in a layout
# stands for one or more white-space characters.
DATE_LAYOUTS = (
    "MonthName D, YYYY",
    "Mon D, YYYY",
    "YYYY-M-D",
    "D-Mon-YYYY",
    "M/D/YYYY",
)

_SPACE = WHITESPACE_CLASS + "+"
_YEAR = "(?!0000)([0-9]{4})"
_NAMED = rf"^([A-Za-z]+){_SPACE}([0-9]{{1,2}}),{_SPACE}{_YEAR}\z"
_ISO = rf"^{_YEAR}-([0-9]{{1,2}})-([0-9]{{1,2}})\z"
_DAY_MON_YEAR = rf"^([0-9]{{1,2}})-([A-Za-z]+)-{_YEAR}\z"
_SLASHED = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}\z"


def _month(name: Column, *names) -> Column:
    """The number of a month by its name in any letter case, null for other words."""
    numbers = {n: str(i + 1) for months in names for i, n in enumerate(months)}
    return F.try_element_at(F.create_map(*[F.lit(x) for x in chain.from_iterable(numbers.items())]), F.lower(name))


def _make(year: Column, month: Column, day: Column) -> Column:
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_date(c) -> Column:
    """Parse a release label into a DATE, or null when no layout matches.

    A label has the form of one layout at most, so only that one takes it apart.
    """
    s = _col(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx)

    return (
        F.when(s.rlike(_NAMED), _make(
            part(_NAMED, 3), _month(part(_NAMED, 1), MONTH_NAMES, MONTH_ABBREVIATIONS), part(_NAMED, 2)))
        .when(s.rlike(_ISO), _make(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3)))
        .when(s.rlike(_DAY_MON_YEAR), _make(
            part(_DAY_MON_YEAR, 3), _month(part(_DAY_MON_YEAR, 2), MONTH_ABBREVIATIONS), part(_DAY_MON_YEAR, 1)))
        .when(s.rlike(_SLASHED), _make(part(_SLASHED, 3), part(_SLASHED, 1), part(_SLASHED, 2)))
    )


def date_parts(date_col) -> dict[str, Column]:
    """Year, month, day and calendar quarter of a DATE column."""
    d = _col(date_col)
    return {
        "release_year": F.year(d),
        "release_month": F.month(d),
        "release_day": F.dayofmonth(d),
        "quarter": F.quarter(d),
    }


def repair_release_label(label, release_year) -> Column:
    """The first of three candidate labels that parses, else the label itself.

    Candidates: the label; the label without a final parenthesised suffix;
    the label followed by ``, YYYY`` when the cleaned release year is exactly
    four digits.  Returns a struct of ``repaired_label`` and ``full_date``.
    """
    lab = _col(label)
    without_suffix = F.regexp_replace(lab, WHITESPACE_CLASS + r"*\([^()]*\)$", "")
    year = clean_text(release_year)
    with_year = F.when(year.rlike(r"^[0-9]{4}$"), F.concat(lab, F.lit(", "), year))

    def first_parsed(*candidates: Column) -> Column:
        # One parse expression applied to each candidate keeps the generated
        # code small; nulls (no year to append) simply fail to parse.
        parsed = F.transform(F.array(*candidates), lambda x: F.struct(x.alias("label"), parse_date(x).alias("date")))
        return F.get(F.filter(parsed, lambda p: p["date"].isNotNull()), 0)

    # Most labels parse as they are: the others are only tried after them.
    first = F.coalesce(first_parsed(lab), first_parsed(without_suffix, with_year))
    return F.struct(F.coalesce(first["label"], lab).alias("repaired_label"),
                    first["date"].alias("full_date"))
