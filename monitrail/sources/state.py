"""Versioned state tables: pseudonym registry, cursors, manifest and audit.

There is no transactional table format in a plain Spark installation, so every state table is a
Parquet folder partitioned by an integer ``version``. A writer only ever adds a new version; a
reader takes the newest one (snapshot tables) or all of them (append-only tables). With one
writer at a time this gives atomic, replayable state on any shared file system.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VERSION = "version"
_VERSION_DIR = re.compile(r"/version=([0-9]+)/")


class StateStore:
    """State tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        full = T.StructType(list(schema.fields) + [T.StructField(VERSION, T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            return None

    def versions(self, name: str, schema: T.StructType) -> list[int]:
        """Committed versions of a table, from the file listing (no Spark job).

        A version folder appears only when its write commits, so a crashed write is invisible.
        """
        df = self._read(name, schema)
        if df is None:
            return []
        found = set()
        for f in df.inputFiles():
            m = _VERSION_DIR.search(f)
            if m:
                found.add(int(m.group(1)))
        return sorted(found)

    def latest_version(self, name: str, schema: T.StructType) -> int | None:
        vs = self.versions(name, schema)
        return vs[-1] if vs else None

    def snapshot(self, name: str, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The newest (or the given) version of a snapshot table; empty if none exists."""
        df = self._read(name, schema)
        v = version if version is not None else self.latest_version(name, schema)
        if df is None or v is None:
            return self.spark.createDataFrame([], schema)
        return df.where(F.col(VERSION) == F.lit(v)).select(*schema.fieldNames())

    def appended(self, name: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """All rows of an append-only table, optionally up to a version."""
        df = self._read(name, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        if upto is not None:
            df = df.where(F.col(VERSION) <= F.lit(upto))
        return df.select(*schema.fieldNames())

    def write_version(self, name: str, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``; a replay of the same version replaces only that version."""
        (
            df.withColumn(VERSION, F.lit(version).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.path(name))
        )

    def next_version(self, name: str, schema: T.StructType) -> int:
        v = self.latest_version(name, schema)
        return 0 if v is None else v + 1
