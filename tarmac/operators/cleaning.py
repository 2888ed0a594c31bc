"""Row-wise cleaning steps. Each takes and returns a DataFrame and is meant
for ``DataFrame.transform``; each is a single projection, so Catalyst
collapses a chain of them into one codegen stage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import GOLD_DECIMAL, fill_double_zero
from tarmac.functions.time import FLIGHT_TIME_FORMAT


def cast_decimals(df: DataFrame, cols: Iterable[str], type_name: str = GOLD_DECIMAL) -> DataFrame:
    """Cast listed columns to a decimal, rounding half away from zero. A bad
    value (NaN, infinite, out of range) becomes NULL rather than an error."""
    return df.withColumns({c: F.col(c).try_cast(type_name) for c in cols})


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NULL (and NaN in doubles) with 0 in listed columns."""
    out = {}
    for c in cols:
        kind = df.schema[c].dataType.typeName()
        if kind in ("double", "float"):
            out[c] = fill_double_zero(F.col(c))
        else:
            out[c] = F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
    return df.withColumns(out)


def fill_unknown(df: DataFrame, cols: Iterable[str], value: str = "unknown") -> DataFrame:
    """Replace NULL with ``'unknown'`` in listed text columns; empty strings
    stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def parse_timestamps(df: DataFrame, cols: Iterable[str], fmt: str = FLIGHT_TIME_FORMAT) -> DataFrame:
    """Parse listed text columns as timestamps; unparseable text gives NULL."""
    return df.withColumns({c: F.try_to_timestamp(F.col(c), F.lit(fmt)) for c in cols})


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)
