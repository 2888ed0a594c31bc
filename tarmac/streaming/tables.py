"""Sources and batch-versioned result tables for streaming jobs.

A ``foreachBatch`` sink may see the same micro-batch twice: after a crash
between writing a batch's output and committing the stream's progress, the
batch is replayed. Result tables here are therefore versioned by batch id:
batch ``b`` always builds on the newest version older than ``b`` and
overwrites version ``b``, so a replay rewrites the same rows instead of
applying them twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.catalog import is_directory, path_exists, remove_own_folder


def raw_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A raw table ``<source_dir>/<name>.parquet`` read as a file stream. A
    micro-batch takes all files that have landed since the last one.

    When the table is a folder, every file landing in it is new input. When
    it is a single file, its parent folder is watched with a name filter."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return stream.select(*schema.fieldNames())


class BatchVersions:
    """A table written once per micro-batch, each batch in its own version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    @property
    def _log(self) -> str:
        return f"{self.root}/versions_log"

    def _version_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def _latest_before(self, batch_id: int | None) -> int | None:
        if not path_exists(self.spark, self._log):
            return None
        log = self.spark.read.parquet(self._log)
        if batch_id is not None:
            log = log.where(F.col("batch_id") < batch_id)
        return log.agg(F.max("batch_id")).first()[0]

    def _read(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(batch_id))

    def base_for(self, batch_id: int) -> DataFrame:
        """The table as it stood before batch ``batch_id``."""
        return self._read(self._latest_before(batch_id))

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write the table as of batch ``batch_id`` (overwriting a replay).

        Versions this object wrote earlier in the same run are removed once
        two newer ones exist: a replay only ever needs the version just
        before it, so storage does not grow with the number of batches."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._version_path(batch_id))
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(self._log)
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > 2:
            remove_own_folder(self.spark, self._version_path(self._written.pop(0)))

    def current(self) -> DataFrame:
        """The newest committed version."""
        return self._read(self._latest_before(None))


class DayVersions:
    """A table in day partitions, of which a micro-batch rewrites only those it
    touches.

    An index with one row per day names the batch that wrote the day's current
    files. The index is versioned by batch, so a replayed batch starts from the
    days as they were before it. Files of earlier batches stay for readers of
    earlier versions, to be expired by the operator."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day = day
        self.index = BatchVersions(spark, f"{self.root}/index", T.StructType().add("day", T.DateType()).add("batch", T.LongType()))

    def _rows(self, index: DataFrame, days: list[date]) -> DataFrame:
        found = index.where(F.col("day").isin(days)).collect() if days else []
        paths = [f"{self.root}/batch={r.batch}/_day={r.day}" for r in found]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int, days: list[date]) -> DataFrame:
        """The rows of ``days`` as they were before a batch."""
        return self._rows(self.index.base_for(batch_id), days)

    def current(self, days: list[date]) -> DataFrame:
        """The rows of ``days`` now."""
        return self._rows(self.index.current(), days)

    def replace_days(self, batch_id: int, days: list[date], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of ``days``; each must have some."""
        rows = rows.select(*self.schema.fieldNames()).withColumn("_day", F.col(self.day))
        rows.repartition("_day").write.mode("overwrite").partitionBy("_day").parquet(f"{self.root}/batch={batch_id}")
        written = self.spark.createDataFrame([(d, batch_id) for d in days], self.index.schema)
        self.index.commit(batch_id, replace_keys(self.index.base_for(batch_id), written, ["day"]))


def replace_keys(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` with the rows of every key in ``updates`` replaced by the
    update rows (NULL keys match NULL)."""
    cond = None
    for k in keys:
        c = base[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = base.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*base.columns))


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk plus checkpoint) instead
    of executor memory, unless the cluster chose a provider. Some state here
    grows with every flight ever seen. A restarted query keeps the provider
    recorded in its checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_STATE) == _DEFAULT_STATE:
        spark.conf.set(key, ROCKSDB_STATE)


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop. Progress is
    kept in ``checkpoint``; running again resumes after the last batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
