"""Amount repairs and exact numeric tests on amount text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import _col, strip_white_space
from feedworks.specs import CURRENCY_SYMBOLS

ACCOUNTING_PATTERN = r"^\(([" + CURRENCY_SYMBOLS + r"]?\d+(?:,\d{3})*(?:\.\d+)?)\)\z"
THOUSANDS_PATTERN = r"(?<=\d),(?=\d{3}(?!\d))"
NUMERIC_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"


def strip_currency(c: Column | str) -> Column:
    """Remove every currency symbol; no conversion."""
    return F.translate(_col(c), CURRENCY_SYMBOLS, "")


def accounting_negative(c: Column | str) -> Column:
    """A whole-cell bracketed amount such as (1,234.50) becomes -1,234.50."""
    return F.regexp_replace(_col(c), ACCOUNTING_PATTERN, "-$1")


def strip_thousands(c: Column | str) -> Column:
    """Remove each comma between a digit and exactly three digits."""
    return F.regexp_replace(_col(c), THOUSANDS_PATTERN, "")


def numeric_text(c: Column | str) -> Column:
    """The text without surrounding white space when it is a plain number (sign, digits,
    optional fraction), else NULL."""
    t = strip_white_space(_col(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t)


def is_negative(num: Column) -> Column:
    """Exact test on numeric text: below zero (so -0.001 is, -0 is not)."""
    return num.startswith("-") & num.rlike("[1-9]")


def abs_above(num: Column, limit: int) -> Column:
    """Exact test on numeric text: absolute value strictly above an integer limit."""
    int_part = F.regexp_extract(num, r"^[+-]?(\d+)", 1)
    frac = F.regexp_extract(num, r"\.(\d+)\z", 1)
    ip = int_part.try_cast("decimal(38,0)")
    lim = F.lit(limit).cast("decimal(38,0)")
    return ip.isNull() | (ip > lim) | ((ip == lim) & frac.rlike("[1-9]"))


def is_uncastable(c: Column | str) -> Column:
    """Non-NULL, non-empty text that is not a plain number."""
    c = _col(c)
    return c.isNotNull() & (c != "") & numeric_text(c).isNull()


def rounded_ratio(part: Column, whole: Column, places: int) -> Column:
    """``part / whole`` of two counts, rounded half up; NULL if ``whole`` is not above zero.

    Whole-number arithmetic, so no digit is rounded twice.
    """
    doubled = part.cast("bigint") * (2 * 10 ** places) + whole
    steps = F.round((doubled - doubled % (whole * 2)) / (whole * 2)).cast("decimal(20,0)")
    return F.when(whole > 0, (steps / F.lit(10 ** places).cast("decimal(10,0)"))
                  .cast(f"decimal(38,{places})"))
