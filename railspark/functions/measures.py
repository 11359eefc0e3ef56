"""Shared punctuality measures and exact rounding helpers.

Percentages and means are doubles rounded half away from zero, which is
what ``F.round`` does.  Means of already rounded one-decimal figures are
taken exactly as sums of whole tenths and rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """round(100 * part / whole, digits); NULL when whole is 0 or NULL."""
    return F.round(
        F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double")),
        digits,
    )


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is TRUE (NULL counts as not true), as bigint."""
    return F.count(F.when(cond, F.lit(1)))


def mean_positive(delay: Column, digits: int = 1) -> Column:
    """Rounded mean of the delays above zero; NULL when there are none."""
    return F.round(F.avg(F.when(delay > 0, delay.cast("double"))), digits)


def div_round_half_away(num: Column, den: Column) -> Column:
    """Integer quotient num / den rounded half away from zero (den > 0)."""
    mag = F.floor((F.abs(num) * 2 + den) / (den * 2))
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def tenths(value: Column) -> Column:
    """A one-decimal figure as a whole number of tenths."""
    return F.round(value * 10).cast("long")


def mean_of_tenths(value: Column, digits: int = 1) -> Column:
    """Exact mean of one-decimal figures, rounded half away to ``digits`` (1 or 2)."""
    total = F.sum(tenths(value))
    n = F.count(value)
    if digits == 1:
        return div_round_half_away(total, n).cast("double") / 10.0
    if digits == 2:
        return div_round_half_away(total * 10, n).cast("double") / 100.0
    raise ValueError("digits must be 1 or 2")


def punctuality_measures(is_late: Column, delay: Column) -> list[Column]:
    """stops, on_time, late, punctuality_pct, avg_delay_minutes over a group."""
    stops = F.count(F.lit(1))
    on_time = count_where(is_late == F.lit(False))
    late = count_where(is_late)
    return [
        stops.alias("stops"),
        on_time.alias("on_time"),
        late.alias("late"),
        pct(on_time, stops).alias("punctuality_pct"),
        mean_positive(delay).alias("avg_delay_minutes"),
    ]
