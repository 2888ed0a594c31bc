"""Merging intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def _merge_once(rows: DataFrame, keys: Sequence[str], start: str, end: str, merges: Sequence[Column]) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col(start) > reached, F.lit(True))
    numbered = rows.withColumn("_apart", apart.cast("long")).withColumn("_group", F.sum("_apart").over(in_order))
    return numbered.groupBy(*keys, "_group").agg(F.min(start).alias(start), F.max(end).alias(end), *merges).drop("_group")


def merge_overlapping(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, merges: Sequence[Column], bucket_seconds: int = _DAY_SECONDS
) -> DataFrame:
    """One row for each run of intervals that share a second, directly or
    through others, per ``keys``. Both ends (whole seconds) belong to an
    interval.

    ``merges`` are aggregates over columns of ``rows`` that keep their column's
    name and give the same result when applied to their own results (sum, min,
    max). They are applied twice: first within each bucket of start times, so
    that a key with a very large share of the rows is spread over many tasks,
    then over what is left of each key."""
    bucketed = rows.withColumn("_bucket", F.floor(F.col(start) / bucket_seconds))
    near = _merge_once(bucketed, [*keys, "_bucket"], start, end, merges).drop("_bucket")
    return _merge_once(near, keys, start, end, merges)
