"""Keep one row per key.

All variants keep the row that sorts first under an explicit total order,
so the result does not depend on input order or partitioning. They are
``row_number() = 1`` over a key window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one
row per key, so a key holding a third of all rows costs no more shuffle
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first row under
    ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def whole_row_desc(df: DataFrame, skip: Sequence[str] = ()) -> list[Column]:
    """Descending order over every column in table order, NULL lowest: the
    final tie-break that makes a pick total."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in skip]


def newest_row(df: DataFrame, keys: Sequence[str], then: Sequence[str] = (), whole_row: bool = True) -> DataFrame:
    """The row with the greatest ``_ingested_at``, then the greatest of each
    column in ``then``, then (optionally) the greatest whole row."""
    order = [F.col("_ingested_at").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in then]
    if whole_row:
        order += whole_row_desc(df, skip=["_ingested_at", *then])
    return latest_per_key(df, keys, order)


FLIGHT_IDENTITY = ["location", "icao24", "firstSeen"]


def distinct_flights(raw_flights: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per flight of a raw flight table.

    A flight is ``(location, icao24, firstSeen)`` with NULL ``icao24`` equal
    to NULL: repeated rows and later refetches of the same flight collapse.
    The kept row is the newest fetch, then the greatest ``lastSeen``, then
    the greatest row over the kept columns.

    With ``columns``, only those (plus the identity, ``lastSeen`` and
    ``_ingested_at``) are kept before the dedup, so the scan reads only what
    the caller needs; rows tied on every kept column are interchangeable."""
    if columns is not None:
        keep = list(dict.fromkeys([*FLIGHT_IDENTITY, "lastSeen", "_ingested_at", *columns]))
        raw_flights = raw_flights.select(*keep)
    return newest_row(raw_flights, FLIGHT_IDENTITY, then=["lastSeen"])
