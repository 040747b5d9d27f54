"""Layered table storage: namespaces, staged full refreshes, scans and published views.

Tables are Parquet, managed by the session catalog inside namespaces that live
under one warehouse folder. A refresh writes the new rows to a staging table
first and swaps it in only after the write succeeded, so a failed write leaves
the previous table whole.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


class RefreshError(RuntimeError):
    """A table refresh failed; names the layer and table. Earlier tables stay replaced."""

    def __init__(self, layer: str, table: str, cause: BaseException):
        super().__init__(f"refresh of {layer}.{table} failed: {cause}")
        self.layer = layer
        self.table = table
        self.cause = cause


@dataclass
class Catalog:
    """Namespaces ``<prefix><layer>`` stored under ``root``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def ensure_namespaces(self, layers=LAYERS) -> None:
        """Creates the layer namespaces if absent."""
        for layer in layers:
            ns = self.namespace(layer)
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{self.root.rstrip('/')}/{ns}.db'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, table))

    def scan_table(self, layer: str, table: str) -> DataFrame:
        """Reads a stored table or view by layer and name."""
        return self.spark.table(self.qualified(layer, table))

    def write_staging(self, df: DataFrame, layer: str, table: str, part: str | None = None) -> tuple[str, int]:
        """Writes ``df`` to a staging table beside ``table``; returns its name and row count.

        The count is observed during the write, so the rows are computed once. The table is
        partitioned by the column ``part``, if given.
        """
        self.ensure_namespaces([layer])
        # A fresh name per write: a staging table left by an interrupted run is never reused.
        staging = self.qualified(layer, f"{table}__staging_{uuid.uuid4().hex[:12]}")
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        try:
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
            if part:
                writer = writer.partitionBy(part)
            writer.saveAsTable(staging)
        except Exception:
            # Only this write's own staging table is removed; the target is untouched.
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
            raise
        return staging, int(obs.get["rows"])

    def swap_in(self, staged: dict[str, str], layer: str) -> None:
        """Replaces each named table with its written staging table: all of them, or none.

        Previous tables are set aside under another name and dropped only once every
        new one is in place. If a rename fails, they return and the staging tables go.
        """
        aside: dict[str, str] = {}
        placed: list[str] = []
        try:
            for table in staged:
                if self.exists(layer, table):
                    previous = self.qualified(layer, f"{table}__previous_{uuid.uuid4().hex[:12]}")
                    self._rename(self.qualified(layer, table), previous)
                    aside[table] = previous
            for table, staging in staged.items():
                self._rename(staging, self.qualified(layer, table))
                placed.append(table)
        except Exception as exc:
            for name in [*(self.qualified(layer, t) for t in placed), *(s for t, s in staged.items() if t not in placed)]:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            for done, previous in aside.items():
                self._rename(previous, self.qualified(layer, done))
            raise RefreshError(layer, table, exc) from exc
        for previous in aside.values():
            self.spark.sql(f"DROP {self._kind(previous)} IF EXISTS {previous}")

    def _kind(self, name: str) -> str:
        return "VIEW" if self.spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER {self._kind(old)} {old} RENAME TO {new}")

    def full_refresh(self, df: DataFrame, layer: str, table: str) -> int:
        """Replaces a table whole with ``df``'s rows and returns the number written.

        The previous table is kept if the write or the swap fails (assumes one writer).
        """
        try:
            staging, rows = self.write_staging(df, layer, table)
            self.swap_in({table: staging}, layer)
        except RefreshError:
            raise
        except Exception as exc:
            raise RefreshError(layer, table, exc) from exc
        return rows

    def replace_part(self, df: DataFrame, layer: str, table: str, part: str, value: str) -> None:
        """Stores ``df`` as the rows of ``table`` whose column ``part`` is ``value``, in place of those it had.

        The table is partitioned by ``part``; no other rows are read or written.
        """
        name = self.qualified(layer, table)
        try:
            if self.exists(layer, table):
                quoted = value.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({part} = '{quoted}') SELECT * FROM {{rows}}", rows=df)
            else:
                df.withColumn(part, F.lit(value)).write.format("parquet").partitionBy(part).saveAsTable(name)
        except Exception as exc:
            raise RefreshError(layer, table, exc) from exc

    def replace_parts(self, df: DataFrame, layer: str, table: str) -> None:
        """Replaces those partitions of a stored table that ``df``, with the table's columns in order, has rows of."""
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            df.write.insertInto(self.qualified(layer, table), overwrite=True)
        except Exception as exc:
            raise RefreshError(layer, table, exc) from exc
        finally:
            self.spark.conf.set(setting, before)

    def replace_view(self, layer: str, name: str, query: str) -> None:
        """Stores ``query`` as a view in the metastore, where every session finds it; it is evaluated on each read.

        A table of that name is replaced, and stays if the view can't be stored.
        """
        view, previous = self.qualified(layer, name), None
        if self.exists(layer, name) and self._kind(view) == "TABLE":
            previous = self.qualified(layer, f"{name}__previous_{uuid.uuid4().hex[:12]}")
            self._rename(view, previous)
        try:
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        except Exception:
            if previous:
                self._rename(previous, view)
            raise
        if previous:
            self.spark.sql(f"DROP TABLE IF EXISTS {previous}")

    def publish_view(self, df: DataFrame, name: str) -> None:
        """Names a query for SQL in this session; it is evaluated on each read."""
        df.createOrReplaceTempView(name)
