"""Numeric expressions: casts with defaults, durations, distances and
exactly rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOLD_DECIMAL = "decimal(10,2)"


def decimal_or_zero(c: Column, type_name: str = GOLD_DECIMAL) -> Column:
    """Cast to a decimal, rounding half away from zero; NULL, NaN, infinities
    and values out of range become 0."""
    return F.coalesce(c.try_cast(type_name), F.lit(0).cast(type_name))


def fill_double_zero(c: Column) -> Column:
    """A double with NULL and NaN replaced by 0."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def double_in_decimal_range_or_zero(c: Column, type_name: str = GOLD_DECIMAL) -> Column:
    """A double kept as a double, but 0 where it is NULL, NaN, infinite or
    outside the range of the gold decimal type."""
    return F.when(c.try_cast(type_name).isNull(), F.lit(0.0)).otherwise(c)


def duration_seconds(first: Column, last: Column) -> Column:
    """``last - first`` in whole seconds as INT, for two timestamps.
    Negative durations are kept."""
    return (F.unix_seconds(last) - F.unix_seconds(first)).try_cast("int")


def epoch_duration_seconds(first: Column, last: Column) -> Column:
    """``last - first`` as INT for two epoch-second columns."""
    return (last - first).try_cast("int")


def slant_distance(horizontal: Column, vertical: Column) -> Column:
    """Euclidean norm of two offsets in metres, NULL offsets taken as 0."""
    h = F.coalesce(horizontal, F.lit(0)).cast("double")
    v = F.coalesce(vertical, F.lit(0)).cast("double")
    return F.sqrt(h * h + v * v)


def round_distance(distance: Column) -> Column:
    """A distance stored to two places, rounded half up."""
    return F.round(distance, 2).try_cast(GOLD_DECIMAL)


def _sign(total: str) -> str:
    return f"(CASE WHEN {total} < 0 THEN -1 ELSE 1 END)"


def mean_half_up_sql(x: str) -> str:
    """SQL aggregate: mean of integer expression ``x`` rounded half away from
    zero to two places, as DOUBLE.

    ``ROUND(AVG(x), 2)`` rounds a binary double; this rounds the exact
    quotient with integer division, so every engine gets the same digits.
    NULL when ``x`` has no non-NULL value."""
    total = f"sum({x})"
    k = (
        f"((abs(CAST({total} AS DECIMAL(38,0))) * 200 + count({x})) "
        f"DIV nullif(count({x}) * 2, 0))"
    )
    return f"(CAST({_sign(total)} * {k} AS DOUBLE) / 100)"


def mean_half_up_decimal_sql(x: str, type_name: str = "DECIMAL(11,2)") -> str:
    """SQL aggregate: mean of a two-place decimal rounded half away from zero
    to two places, exactly."""
    total = f"sum({x})"
    k = (
        f"((abs(CAST({total} * 100 AS DECIMAL(38,0))) * 2 + count({x})) "
        f"DIV nullif(count({x}) * 2, 0))"
    )
    return f"CAST(CAST({_sign(total)} * {k} AS DECIMAL(38,0)) / 100 AS {type_name})"


def mean_half_up(x: str) -> Column:
    """:func:`mean_half_up_sql` as a Column, for ``agg``."""
    return F.expr(mean_half_up_sql(x))


def mean_half_up_decimal(x: str) -> Column:
    """:func:`mean_half_up_decimal_sql` as a Column, for ``agg``."""
    return F.expr(mean_half_up_decimal_sql(x))
