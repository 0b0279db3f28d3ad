"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: every code point that
# Python's str.isspace() accepts (ASCII controls TAB..CR, the file, group,
# record and unit separators U+001C..U+001F, space, NEL, no-break space and
# the Unicode space separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]"

# Spellings that mean "no value" once trimmed (compared in lower case).
MISSING_TOKENS = ("", "nan")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c) -> Column:
    """Remove leading and trailing white space (the full Unicode set).

    Searching that set is slow, so texts that begin and end with a visible
    ASCII character are taken as they are.
    """
    text = _col(c)
    visible = [F.substring(text, at, 1).between("!", "~") for at in (1, -1)]
    return F.when(visible[0] & visible[1], text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def clean_text(c) -> Column:
    """Trim white space; an empty result or any-case ``nan`` becomes null.

    Case and inner spacing are kept, so ``not mentioned`` and ``N/A`` pass
    through unchanged.
    """
    t = trim_whitespace(c)
    long = F.length(t) > max(map(len, MISSING_TOKENS))
    return F.when(long | ~F.lower(t).isin(*MISSING_TOKENS), t)


def strip_enclosing_chars(c) -> Column:
    """Drop the first and the last character (quotes or not); null stays null."""
    col = _col(c)
    return col.substr(F.lit(2), F.length(col) - F.lit(2))


def strip_first_char(c) -> Column:
    """Drop the first character; null stays null."""
    col = _col(c)
    return col.substr(F.lit(2), F.greatest(F.length(col) - F.lit(1), F.lit(0)))


def strip_last_char(c) -> Column:
    """Drop the last character; a one-character or empty value gives ''."""
    col = _col(c)
    return col.substr(F.lit(1), F.length(col) - F.lit(1))


def fill_missing(c, value: str) -> Column:
    """Replace null with a fill value (text columns)."""
    return F.coalesce(_col(c), F.lit(value))
