"""Session settings and the shared work folder.

Jobs run on the session they are given. They pin the SQL session zone to
UTC (every time in the feeds is UTC), write timestamps with usable Parquet
statistics, and keep intermediate tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the results rely on. Adaptive execution (runtime
    broadcast choice, skewed-partition splitting, partition coalescing) is
    on by default in Spark and left to the cluster's configuration."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # INT96 timestamps carry no min/max statistics; micros let a scan skip
    # row groups older than a high-water mark.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # A JSON object that names a field twice is still valid.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor "
            "can reach before running jobs that write intermediate tables"
        )
    return path.rstrip("/")


def new_lake(spark: SparkSession, label: str = "lake") -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/tarmac-{label}-{uuid.uuid4().hex[:12]}"


def version_name() -> str:
    """A sortable, unique folder name for a new table version."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"
