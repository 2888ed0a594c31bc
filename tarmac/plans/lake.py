"""Where a run keeps its tables.

A lake is one root folder with a fixed layout::

    <root>/bronze/<feed>/year=/month=/   raw rows, append-only
    <root>/silver/<feed>/year=/month=/   cleaned rows, append-only
    <root>/gold/<table>/<version>/       gold tables, one folder per version
    <root>/control/<version>/            the high-water-mark table
    <root>/quarantine/<name>/            rejected payloads and rows
    <root>/checkpoints/<stream>/         streaming progress

Gold and control tables are registered in the session catalog under
``<database>.<table>`` and ``<control_database>.metadata_table``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarmac.session import new_lake, prepare


@dataclass
class Lake:
    spark: SparkSession
    root: str
    database: str = "gold"
    control_database: str = "silver"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake", **kw) -> "Lake":
        """A lake in a new folder under the shared checkpoint folder, with
        catalog namespaces of its own: jobs that run one after the other or
        at once never touch each other's tables, nor those of a kept lake."""
        prepare(spark)
        root = new_lake(spark, label)
        run = root.rsplit("-", 1)[1]
        return cls(spark, root, **{"database": f"gold_{run}", "control_database": f"silver_{run}"} | kw)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, feed: str) -> str:
        return self.path("bronze", feed)

    def silver(self, feed: str) -> str:
        return self.path("silver", feed)

    def gold_root(self, table: str) -> str:
        return self.path("gold", table)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def gold_table(self, table: str) -> str:
        return f"{self.database}.{table}"

    @property
    def control_table(self) -> str:
        return f"{self.control_database}.metadata_table"
