"""Catalog objects: namespace, typed external tables, views.

Tables are plain Parquet folders registered in the session catalog. A table
is replaced by writing a complete new version next to the old one and then
pointing the catalog entry at it, so the previous version stays readable
until the new one is fully written, and a failed write leaves the table as
it was. Old versions are left in place for the operator to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.schemas import ddl
from tarmac.session import version_name


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run
    (a superseded version or round). Never call it on a path that came from
    an argument, a setting or the data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def create_namespace(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[-1]["data_type"]  # a column may have that name too


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new complete version folder under ``table_root``."""
    path = f"{table_root.rstrip('/')}/{version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest completely written version folder under ``table_root``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hpath(table_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(root)] if fs.exists(root) else []
    for name in sorted(names, reverse=True):
        if name.startswith("v") and fs.exists(hpath(f"{table_root}/{name}/_SUCCESS")):
            return f"{table_root}/{name}"
    return None


def create_table_if_missing(
    spark: SparkSession, name: str, schema: T.StructType, table_root: str
) -> bool:
    """Declare an empty typed Parquet table at a fresh version folder unless
    ``name`` exists already. Returns True when it was created."""
    if table_exists(spark, name):
        return False
    path = write_version(spark.createDataFrame([], schema), table_root)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet LOCATION '{path}'")
    return True


def point_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Point catalog table ``name`` at version folder ``path``."""
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING parquet LOCATION '{path}'")


def replace_table(
    spark: SparkSession, name: str, df: DataFrame, schema: T.StructType, table_root: str
) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the table.

    ``df`` may read the current version of ``name``: the new rows go to a new
    folder, and the catalog moves only after the write has committed."""
    out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = write_version(out, table_root)
    point_table(spark, name, schema, path)
    return spark.table(name)


def temp_view_over_path(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name a Parquet folder for SQL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING parquet OPTIONS (path '{path}')")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store ``query`` as a replaceable catalog view. The query may refer to
    catalog tables and views, not temporary views."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
