"""One-pass approximate aggregates.

All of them aggregate partially on each map task and merge small summaries
after the shuffle, so their memory does not grow with the rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative error, and
# exact (list mode) for small counts.
HLL_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate count of distinct non-NULL values: a mergeable HLL sketch
    per group, read out as an integer estimate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(c: Column | str, qs: Sequence[float], accuracy: int = 10000) -> Column:
    """Values of the data at quantiles ``qs``, within a rank error of about
    1/``accuracy`` of the group size."""
    return F.percentile_approx(c, list(qs), accuracy)


def frequent_items(df: DataFrame, column: str, most: int, tracked: int = 10_000) -> DataFrame:
    """The ``most`` most frequent values of a text column in one pass: ``item``,
    its estimated ``count``, and ``n``, the rows counted. The error shrinks
    with the number of values the sketch has ``tracked``."""
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return top.select("n", F.inline("top"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same
    seed over the same input gives the same sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
