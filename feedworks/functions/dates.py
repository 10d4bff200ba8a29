"""Date repairs: US dates and several vendor formats to ISO text; strict ISO parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import _col, strip_white_space

US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _iso(d: Column) -> Column:
    return d.cast("string")


def normalize_us_date(c: Column | str) -> Column:
    """Whole-cell M/D/YYYY that is a real date becomes YYYY-MM-DD; anything else stays."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN),
                  F.coalesce(_iso(F.try_to_date(c, "M/d/yyyy")), c)).otherwise(c)


def _from_parts(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")


# Formats tried in order by parse_date_multi.
MULTI_FORMATS = ["d-MMM-yyyy", "M/d/yyyy", "d/M/yyyy", "M-d-yyyy"]


def parse_date_multi(c: Column | str, formats: list[str] = MULTI_FORMATS) -> Column:
    """First format giving a real calendar date wins, as YYYY-MM-DD; otherwise unchanged.

    Day and month take one or two digits, the year four; month names are English
    abbreviations in any case.
    """
    c = _col(c)
    candidates = []
    for fmt in formats:
        if fmt == "d-MMM-yyyy":
            m = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})\z"
            candidates.append(F.when(c.rlike(m), F.try_to_date(c, "d-MMM-yyyy")))
        elif fmt in ("M/d/yyyy", "d/M/yyyy", "M-d-yyyy"):
            sep = fmt[1]
            m = r"^(\d{1,2})" + sep + r"(\d{1,2})" + sep + r"(\d{4})\z"
            a, b, y = (F.regexp_extract(c, m, i) for i in (1, 2, 3))
            month, day = (a, b) if fmt[0] == "M" else (b, a)
            candidates.append(F.when(c.rlike(m), _from_parts(y, month, day)))
        elif fmt == "yyyyMMdd":
            m = r"^(\d{4})(\d{2})(\d{2})\z"
            y, mo, d = (F.regexp_extract(c, m, i) for i in (1, 2, 3))
            candidates.append(F.when(c.rlike(m), _from_parts(y, mo, d)))
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    return F.coalesce(*[_iso(x) for x in candidates], c)


def iso_date(c: Column | str) -> Column:
    """The date of a YYYY-MM-DD text (surrounding white space ignored) that is a real date,
    else NULL."""
    t = strip_white_space(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def month_bounds(month: str) -> tuple[Column, Column]:
    """First day of ``YYYY-MM`` and first day of the next month, as date literals."""
    start = F.to_date(F.lit(month + "-01"))
    return start, F.add_months(start, 1)
