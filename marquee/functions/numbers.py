"""Numeric parsing expressions.

Three families, matching three loaders:

* ``to_float`` / ``to_int``: the star loader's lenient parsing.  Bad input
  becomes null; integers go through a 64-bit float and truncate toward zero.
* ``strict_double`` / ``strict_bigint``: the cleaning job's conversions, which
  must succeed or send the line to quarantine.
* ``flat_float`` / ``flat_integer``: the flat-table load, where integers are
  rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE, _col, trim_whitespace

_DIGITS = "[0-9]+(?:_[0-9]+)*"
# Decimal numeral: optional sign, digits with an optional point, optional
# exponent; '_' may separate digits.
DECIMAL_NUMERAL = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
# Integer numeral: optional sign and digits, '_' between digits allowed.
INTEGER_NUMERAL = rf"^[+-]?{_DIGITS}$"
# Infinity and not-a-number spellings a float conversion accepts.
SPECIAL_FLOAT = r"^[+-]?(?i:inf|infinity|nan)$"
# Plain decimal numeral without digit separators (flat-table load).
PLAIN_NUMERAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

_INF = float("inf")
_LONG_LOW = -9.223372036854775808e18   # -2**63
_LONG_HIGH = 9.223372036854775808e18   # 2**63 (exclusive)
_INT_LOW, _INT_HIGH = -2147483648, 2147483647


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(_INF), x)


def _decimal(c) -> Column:
    """The value of a decimal numeral after trimming, infinite when too large, else null."""
    t = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when(t.rlike(DECIMAL_NUMERAL), F.regexp_replace(t, "_", "").try_cast("double"))


def to_float(c) -> Column:
    """Lenient float: a finite decimal numeral after trimming, else null."""
    return _finite(_decimal(c))


def to_int(c) -> Column:
    """Lenient integer: drop commas, parse as float, truncate toward zero.

    Null when the text is not a numeral or the value leaves the BIGINT range
    (2**63 itself must be excluded explicitly: as a double it equals the
    BIGINT maximum, which a cast would saturate to).
    """
    f = to_float(F.regexp_replace(_col(c), ",", ""))
    return F.when(f < F.lit(_LONG_HIGH), f).try_cast("bigint")


def to_int32(c) -> Column:
    """``to_int`` restricted to the INT range."""
    return _decimal(F.regexp_replace(_col(c), ",", "")).try_cast("int")


def is_integer_literal(c) -> Column:
    """True when the trimmed text is an integer numeral inside BIGINT."""
    t = trim_whitespace(c)
    return t.rlike(INTEGER_NUMERAL) & F.regexp_replace(t, "_", "").try_cast("bigint").isNotNull()


def is_decimal_literal(c) -> Column:
    """True when the trimmed text is a decimal numeral, ``inf`` or ``nan``."""
    t = trim_whitespace(c)
    return t.rlike(DECIMAL_NUMERAL) | t.rlike(SPECIAL_FLOAT)


def strict_bigint(c) -> Column:
    """Integer-numeral text as BIGINT (null when it is not one)."""
    t = trim_whitespace(c)
    return F.when(t.rlike(INTEGER_NUMERAL), F.regexp_replace(t, "_", "").try_cast("bigint"))


def strict_double(c) -> Column:
    """Decimal-numeral text as DOUBLE; ``inf`` and ``nan`` spellings included."""
    t = trim_whitespace(c)
    lowered = F.lower(t)
    special = (
        F.when(lowered.rlike("nan$"), F.lit(float("nan")))
        .when(lowered.startswith("-"), F.lit(-_INF))
        .otherwise(F.lit(_INF))
    )
    return (
        F.when(t.rlike(DECIMAL_NUMERAL), F.regexp_replace(t, "_", "").try_cast("double"))
        .when(t.rlike(SPECIAL_FLOAT), special)
    )


def flat_float(c) -> Column:
    """Flat-table number: a finite plain numeral after trimming, else null."""
    t = trim_whitespace(c)
    return _finite(F.when(t.rlike(PLAIN_NUMERAL), t.try_cast("double")))


def flat_integer(c, kind: str = "bigint") -> Column:
    """Flat-table integer: ``flat_float`` rounded half to even, null out of range."""
    x = F.bround(flat_float(c), 0)
    if kind == "int":
        return F.when(x.between(_INT_LOW, _INT_HIGH), x.cast("int"))
    return F.when((x >= F.lit(_LONG_LOW)) & (x < F.lit(_LONG_HIGH)), x.try_cast("bigint"))
