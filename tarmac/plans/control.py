"""The control table: one high-water mark per source family.

``last_processed_date`` is the newest ``_ingested_at`` already moved to
silver. Setup is idempotent, a missing family reads as the epoch, and a mark
moves only forward, to the newest stamp actually read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.operators.upsert import update_matched
from tarmac.session import EPOCH
from tarmac.sources.catalog import create_namespace, replace_table, table_exists

FAMILIES = ("weather", "flights")


def seeded_control(spark: SparkSession, existing: DataFrame | None) -> DataFrame:
    """One row per distinct family name among ``existing`` plus the seeds,
    holding the greatest non-NULL mark (the epoch when there is none).
    Names compare exactly; repeated rows collapse."""
    seeds = spark.createDataFrame([(n, None) for n in FAMILIES], S.CONTROL)
    rows = seeds if existing is None else existing.select(*S.CONTROL.fieldNames()).unionByName(seeds)
    return rows.groupBy("source_name").agg(
        F.coalesce(F.max("last_processed_date"), F.lit(EPOCH)).alias("last_processed_date")
    )


def read_mark(control: DataFrame, family: str) -> datetime:
    """The greatest mark of ``family``; the epoch when it has none."""
    value = control.where(F.col("source_name") == family).agg(F.max("last_processed_date")).first()[0]
    return value if value is not None else EPOCH


def bootstrap_control(lake, existing: DataFrame | None = None) -> DataFrame:
    """Create the control table if missing, seeding each family at the epoch
    and folding in ``existing`` rows (greatest mark per name). Running it
    again changes nothing: the table is rewritten only when a row differs."""
    spark = lake.spark
    create_namespace(spark, lake.control_database)
    rows = existing
    if table_exists(spark, lake.control_table):
        current = spark.table(lake.control_table)
        rows = current if existing is None else current.unionByName(existing.select(*S.CONTROL.fieldNames()))
        wanted = seeded_control(spark, rows)
        if wanted.exceptAll(current).isEmpty() and current.exceptAll(wanted).isEmpty():
            return current
        return replace_table(spark, lake.control_table, wanted, S.CONTROL, lake.path("control"))
    return replace_table(spark, lake.control_table, seeded_control(spark, rows), S.CONTROL, lake.path("control"))


def start_empty_control(lake) -> None:
    """Point the control table at a new empty version inside ``lake``."""
    from tarmac.sources.catalog import point_table, write_version

    spark = lake.spark
    create_namespace(spark, lake.control_database)
    path = write_version(spark.createDataFrame([], S.CONTROL), lake.path("control"))
    point_table(spark, lake.control_table, S.CONTROL, path)


def advance_mark(lake, family: str, newest: datetime | None) -> DataFrame:
    """Move ``family``'s mark to ``newest`` (never backwards); leave it alone
    when the batch was empty."""
    spark = lake.spark
    current = spark.table(lake.control_table)
    if newest is None:
        return current
    new = (
        current.where(F.col("source_name") == family)
        .select("source_name", F.greatest("last_processed_date", F.lit(newest)).alias("last_processed_date"))
        .groupBy("source_name").agg(F.max("last_processed_date").alias("last_processed_date"))
    )
    merged = update_matched(current, new, ["source_name"], ["last_processed_date"])
    return replace_table(spark, lake.control_table, merged, S.CONTROL, lake.path("control"))


def set_marks(lake, marks: dict[str, datetime | None]) -> None:
    """Move several marks in one write, adding rows that the table lacks; never
    backwards, and not at all where there is no new value. Used for the marks of
    single steps, which setup does not seed."""
    spark = lake.spark
    rows = [(name, value) for name, value in marks.items() if value is not None]
    if not rows:
        return
    merged = spark.table(lake.control_table).unionByName(spark.createDataFrame(rows, S.CONTROL))
    merged = merged.groupBy("source_name").agg(F.max("last_processed_date").alias("last_processed_date"))
    replace_table(spark, lake.control_table, merged, S.CONTROL, lake.path("control"))
