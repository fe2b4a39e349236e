"""Versioned Parquet tables for the reads warehouse and the plate registry.

A table is a folder of *versions* ``v000001``, ``v000002``, ... Each version is
a complete table partitioned by one column (local read date for reads,
project for the registry). The current version is the highest one whose
write committed (Spark's ``_SUCCESS`` marker), so a full replacement becomes
visible all at once and readers never see a half-written table.

* ``append`` adds files to the current version through Spark's commit
  protocol; a failed job leaves nothing visible.
* ``replace`` writes a new version.
* ``stage_partitions`` and ``switch_partitions`` replace some partitions of the
  current version. Their new rows are written to a *layer* beside the old
  ones and stay invisible until one small file names the layer and the
  partitions that it takes over: readers see all of them old or all new.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbscan import schemas
from curbscan.sources import fs


class VersionedTable:
    """A Parquet table, partitioned unless small, with atomic replacement of all or of some partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col

    # -- versions -----------------------------------------------------------
    def _versions(self) -> list[str]:
        return [d for d in fs.list_dirs(self.spark, self.path) if d.startswith("v") and d[1:].isdigit()]

    def current_version(self) -> str | None:
        for name in reversed(self._versions()):
            if fs.exists(self.spark, os.path.join(self.path, name, "_SUCCESS")):
                return name
        return None

    def _next_version(self) -> str:
        versions = self._versions()
        number = int(versions[-1][1:]) + 1 if versions else 1
        return f"v{number:06d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def location(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return os.path.join(self.path, version)

    # -- reads --------------------------------------------------------------
    def _layers(self) -> list[tuple[str, list[str]]]:
        """Folders that hold rows of the current version, oldest first, each with the partitions it took over."""
        version = self.location()
        root = os.path.join(version, "_layers")
        commits = [json.loads(fs.read_text(self.spark, os.path.join(root, f)))
                   for f in fs.list_files(self.spark, root) if f.endswith(".json")]
        return [(version, []), *[(os.path.join(root, c["folder"]), c["partitions"]) for c in commits]]

    def read(self) -> DataFrame:
        """The current version, columns in declared order."""
        found, taken = None, set()
        for folder, partitions in reversed(self._layers()):
            rows = self.spark.read.schema(self.schema).parquet(folder)
            if taken:
                kind = self.schema[self.partition_col].dataType
                rows = rows.filter(~F.col(self.partition_col).isin(*[F.lit(v).cast(kind) for v in sorted(taken)]))
            found = rows if found is None else rows.unionByName(found)
            taken |= set(partitions)
        return found.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    # -- writes -------------------------------------------------------------
    def _writer(self, df: DataFrame):
        ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        # Rebalance lets adaptive execution split a hot partition value over several
        # writers and merge small ones, instead of one task per value.
        if self.partition_col is None:
            return ordered.write
        return ordered.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table, empty or from ``df``, when it has no version yet."""
        if self.exists():
            return
        if df is None:
            df = self.spark.createDataFrame([], self.schema)
        self.replace(df)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self._layers()[-1][0])

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current when its commit ends."""
        target = os.path.join(self.path, self._next_version())
        self._writer(df).mode("errorifexists").parquet(target)
        return target

    # -- small state kept beside the data ------------------------------------
    def read_state(self, name: str) -> dict | None:
        """The newest JSON state record ``name`` of the current version (None when absent).

        Records are never rewritten: each update adds a file named by its time,
        and the folder ``_state`` starts with an underscore, so Parquet readers skip it.
        """
        folder = os.path.join(self.location(), "_state")
        records = [f for f in fs.list_files(self.spark, folder) if f.startswith(name + "-") and f.endswith(".json")]
        if not records:
            return None
        return json.loads(fs.read_text(self.spark, os.path.join(folder, records[-1])))

    def write_state(self, name: str, record: dict) -> None:
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        fs.write_text(self.spark, os.path.join(self.location(), "_state", f"{name}-{stamp}.json"), json.dumps(record))

    def stage_partitions(self, df: DataFrame) -> str:
        """Write rows that will replace partitions of the current version; readers don't see them yet."""
        folder = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._writer(df).mode("errorifexists").parquet(os.path.join(self.location(), "_layers", folder))
        return folder

    def switch_partitions(self, folder: str, partitions: list[str]) -> None:
        """Put the staged rows in the place of all ``partitions`` (values as text), at once."""
        root = os.path.join(self.location(), "_layers")
        number = sum(f.endswith(".json") for f in fs.list_files(self.spark, root)) + 1
        draft = os.path.join(root, folder + ".draft")
        fs.write_text(self.spark, draft, json.dumps({"folder": folder, "partitions": sorted(partitions)}))
        fs.rename(self.spark, draft, os.path.join(root, f"{number:08d}.json"))


def reads_table(spark: SparkSession, path: str) -> VersionedTable:
    """The reads warehouse, partitioned by local read date."""
    return VersionedTable(spark, path, schemas.READS, "date_lecture")


def registry_table(spark: SparkSession, path: str) -> VersionedTable:
    """The plate registry, partitioned by project."""
    return VersionedTable(spark, path, schemas.REGISTRY, "id_projet")


def roads_table(spark: SparkSession, path: str) -> VersionedTable:
    """The normalised road centrelines."""
    return VersionedTable(spark, path, schemas.ROADS)
