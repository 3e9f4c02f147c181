"""Rounding and duration column expressions shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round1(col: Column | str) -> Column:
    """One decimal, halves up, after a first rounding to six decimals.

    Medians and means of two-decimal minutes often land on x.x5; the first
    rounding removes binary noise (x.x4999999) so that halves go up the same
    way in every engine.
    """
    return F.round(F.round(_c(col), 6), 1)


def round_whole(col: Column | str) -> Column:
    """Whole number, halves up, after a first rounding to six decimals."""
    return F.round(F.round(_c(col), 6), 0)


def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Minutes from `earlier` to `later`, both cut to whole seconds, rounded half up to 2 places."""
    seconds = F.unix_timestamp(_c(later)) - F.unix_timestamp(_c(earlier))
    return F.round(seconds / F.lit(60.0), 2)


def exact_minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Minutes from `earlier` to `later` at microsecond precision, unrounded."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(60_000_000.0)


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, null when whole is zero or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
