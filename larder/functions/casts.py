"""Typed conversions used by staging and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"
CENTS = "decimal(38,2)"
TIME_FORM = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00|Z)?)?$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(col: Column | str) -> Column:
    """An identifier as decimal digits; a whole-valued float loses its '.0'."""
    c = _as_column(col)
    return F.when(
        F.floor(c) == c, F.format_string("%d", c.cast("long"))
    ).otherwise(c.cast("string"))


def utc_instant(col: Column | str) -> Column:
    """Read text as a UTC instant; a malformed value fails the query.

    Accepts a date and time with a space or 'T', one to six fraction digits,
    an optional '+00:00' or 'Z', or a bare date meaning midnight.
    """
    c = _as_column(col)
    unread = F.raise_error(F.concat(F.lit("not a date and time: "), c.cast("string"))).cast("timestamp")
    return F.when(c.isNull() | c.cast("string").rlike(TIME_FORM), c.cast("timestamp")).otherwise(unread)


def try_utc_instant(col: Column | str) -> Column:
    """Like ``utc_instant`` but NULL for text that is not a readable time."""
    c = _as_column(col)
    return F.when(c.cast("string").rlike(TIME_FORM), F.try_to_timestamp(c))


def nearest_long(col: Column | str) -> Column:
    """Nearest integer, halves away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(_as_column(col), 0).cast("long")


def money(col: Column | str) -> Column:
    """A double as an exact decimal with nine places; NaN fails the query."""
    c = _as_column(col)
    return F.when(
        F.isnan(c), F.raise_error(F.lit("NaN amount cannot become a decimal"))
    ).otherwise(c.cast(MONEY)).cast(MONEY)


def round_cents(col: Column | str) -> Column:
    """Round to two places, halves away from zero, as decimal(38,2)."""
    return F.round(_as_column(col), 2).cast(CENTS)


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(_as_column(col))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` for a decimal total, NULL when count is zero.

    The total is widened to 18 places first, so rounding the mean to cents
    afterwards cannot be thrown off by an intermediate rounding.
    """
    t = _as_column(total).cast("decimal(38,18)")
    n = _as_column(count)
    return F.when(n > 0, t / n.cast("decimal(20,0)"))


def exact_double_sum(col: Column | str) -> Column:
    """Sum of a double column taken exactly (as nine-place decimals), then
    returned as a double, so the result does not depend on row order."""
    return F.sum(_as_column(col).cast(MONEY)).cast("double")
