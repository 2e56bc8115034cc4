"""Lenient typing of the raw text feed.

Every parser returns NULL instead of failing, so one malformed line never
aborts a run. All of them are built-in column expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fractional digits.
# NaN, infinity, exponents, thousands separators and words do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number: optional sign and digits, optionally followed by a zero
# fraction (4011.0 is store 4011; 4011.5 is not a store number).
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
# Day/month/four-digit year; day and month may be written with or without a
# leading zero (01/02/2019 or 1/2/2019).
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Known date corrections: raw text that cannot parse, and the week it means.
# '14/13/2019' is the week ending Friday 2019-06-14 (month 13 does not exist).
DATE_OVERRIDES = {"14/13/2019": "2019-06-14"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: str | Column) -> Column:
    """Trimmed plain decimal text as a double, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number(c: str | Column) -> Column:
    """Trimmed text whose value is a whole number, as a long; else NULL (also on overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN),
                  F.regexp_replace(t, r"\.0+$", "").try_cast("long"))


def parse_dmy(c: str | Column) -> Column:
    """Trimmed day/month/yyyy text as a date; NULL if malformed or impossible."""
    t = F.trim(_col(c))
    # the pattern guard keeps the parser's own leniency (signs, long years) out
    return F.when(t.rlike(DMY_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def repair_date(c: str | Column, overrides: dict[str, str] | None = None) -> Column:
    """Parsed date, else the known correction for that exact text, else NULL."""
    overrides = DATE_OVERRIDES if overrides is None else overrides
    raw = _col(c)
    fallback = F.lit(None).cast("date")
    for text, iso in overrides.items():
        fallback = F.when(raw == F.lit(text), F.lit(iso).cast("date")).otherwise(fallback)
    return F.coalesce(parse_dmy(raw), fallback)


def date_was_unparsed(c: str | Column) -> Column:
    """True whenever the plain parse failed, whether or not it was repaired."""
    return parse_dmy(c).isNull()


def lenient_flag(c: str | Column) -> Column:
    """Integer text is true when non-zero; else true/false in any case; else false."""
    t = F.trim(_col(c))
    return (F.when(t.rlike(r"^[+-]?0*[1-9][0-9]*$"), F.lit(True))
            .when(t.rlike(r"^[+-]?0+$"), F.lit(False))
            .when(F.lower(t) == "true", F.lit(True))
            .otherwise(F.lit(False)))


def quality_code(amount: str | Column) -> Column:
    """MISSING, NEGATIVE, ZERO or VALID for a parsed sales amount."""
    a = _col(amount)
    return (F.when(a.isNull(), F.lit("MISSING"))
            .when(a < 0, F.lit("NEGATIVE"))
            .when(a == 0, F.lit("ZERO"))
            .otherwise(F.lit("VALID")))


# The sales quality codes, in the order they are tested.
QUALITY_CODES = ["VALID", "MISSING", "NEGATIVE", "ZERO"]
