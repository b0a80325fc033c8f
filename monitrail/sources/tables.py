"""Reading the warehouse views.

A site reads either Parquet snapshots of the views (the normal case for a research copy) or the
live warehouse over JDBC. Both paths return DataFrames with the declared schemas of
``monitrail.schemas``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monitrail.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One view from a Parquet snapshot folder, ``{root}/{name}.parquet``, with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int = 8,
    predicates: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One warehouse view read over JDBC, split into ``num_partitions`` range queries.

    With ``predicates`` each condition is one query instead, such as the even time ranges of
    ``sources.splits.split_predicates``. ``num_partitions`` also caps the number of concurrent queries against the live source.
    Credentials go in ``properties`` and never in the URL, so they stay out of plans.
    """
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    schema = SCHEMAS[name]
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@dataclass
class Tables:
    """The views and state tables a job reads, loaded lazily from one snapshot folder.

    Attributes can be replaced, for instance by a stream, a state version or a test table:
    ``Tables(spark, root).with_(cursors=df)``.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            ov = self.__dict__.get("overrides") or {}
            if name in ov:
                return ov[name]
            if self.root is None:
                raise KeyError(f"table {name} is not available")
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def with_(self, **tables: DataFrame) -> "Tables":
        merged = dict(self.overrides or {})
        merged.update(tables)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All views of one snapshot folder."""
    return Tables(spark, root)
