"""Upserts on plain Parquet tables, as joins.

``upsert`` updates listed columns where the key matches, inserts new keys and
never deletes (a type-1 slowly changing dimension with an audit stamp):

===================  ================  ==================  ===============
row is in            updatable cols    insert-only cols    audit stamp
===================  ================  ==================  ===============
target only          target            target              unchanged
source only          source            source              now
both, cols differ    source            target              now
both, none differ    source            target              unchanged
===================  ================  ==================  ===============

Both sides carry a literal presence flag into a full outer join, because a
NULL key does not mean a side is missing. Keys match null-safely. The join
shuffles both sides on the key once; Spark plans a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RepeatedKeys(ValueError):
    """A merge source holds more than one row for some key."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Reject a merge source with repeated keys (NULL keys compared equal)."""
    dup = source.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise RepeatedKeys(f"merge source repeats key {dup[0].asDict()}")


def _t(c: str) -> Column:
    return F.col(f"t.`{c}`")


def _s(c: str) -> Column:
    return F.col(f"s.`{c}`")


def _null_safe_match(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [_t(k).eqNullSafe(_s(k)) for k in keys])


def changed_columns(cols: Sequence[str], raw: dict[str, str] | None = None) -> Column:
    """True when any tracked column differs between target and source.

    Default: a NULL-safe comparison of the values as stored. With ``raw``
    (column -> source column holding the value before casting), the literal
    test: both values non-NULL and different."""
    if raw is None:
        parts = [~_t(c).eqNullSafe(_s(c)) for c in cols]
    else:
        parts = [
            F.coalesce(_t(c).isNotNull() & _s(raw[c]).isNotNull() & (_t(c) != _s(raw[c])), F.lit(False))
            for c in cols
        ]
    return reduce(lambda a, b: a | b, parts)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_only_cols: Sequence[str] = (),
    now: datetime | Column | None = None,
    stamp_col: str = "LastModifiedDate",
    raw_compare: dict[str, str] | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the merged table.

    ``target`` has the table's columns including ``stamp_col``; ``source``
    has the same columns except the stamp (plus any ``raw_compare`` columns).
    Returns the target's columns in the target's order."""
    if check_unique:
        assert_unique_keys(source, keys)
    stamp = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, _null_safe_match(keys), "full_outer")
    in_t = _t("_in_target").isNotNull()
    in_s = _s("_in_source").isNotNull()
    changed = changed_columns(update_cols, raw_compare)
    out = []
    for name in target.columns:
        if name in keys or name in update_cols:
            col = F.when(in_s, _s(name)).otherwise(_t(name))
        elif name in insert_only_cols:
            col = F.when(in_t, _t(name)).otherwise(_s(name))
        elif name == stamp_col:
            col = (
                F.when(~in_t, stamp)
                .when(~in_s, _t(name))
                .when(changed, stamp)
                .otherwise(_t(name))
            )
        else:
            col = _t(name)
        out.append(col.cast(target.schema[name].dataType).alias(name))
    return joined.select(*out)


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], set_cols: Sequence[str]
) -> DataFrame:
    """Update target rows that match a source row; ignore unmatched source
    rows (a merge with only a matched-update clause). ``source`` must have
    one row per key."""
    s = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in set_cols]).withColumn("_hit", F.lit(True))
    j = target.join(s, list(keys), "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *[
            (F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in set_cols else F.col(c))
            .cast(target.schema[c].dataType).alias(c)
            for c in target.columns
        ]
    )
