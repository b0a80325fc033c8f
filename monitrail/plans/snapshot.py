"""Snapshot ingest: typed copies of the warehouse views with quarantined rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.operators.reports import REQUIRED_COLUMNS, ingest_counts, validate, write_snapshot
from monitrail.sources.tables import Tables


def ingest_snapshots(tables: Tables, root: str) -> DataFrame:
    """Validate every view, write accepted rows by day and rejects to quarantine, return counts.

    Input rows are counted in the views, accepted and rejected ones in the written tables, so a
    row that got lost on the way shows. ``root`` is a new folder for each ingest.
    """
    spark = tables.spark
    schemas = {}
    for name in REQUIRED_COLUMNS:
        validated = validate(name, getattr(tables, name))
        write_snapshot(name, validated, root)
        schemas[name] = validated.schema
    stored = {}
    for name, schema in schemas.items():
        # Read back with the known schema: an empty view leaves a folder without data files.
        ok = spark.read.schema(T.StructType([f for f in schema.fields if f.name != "failed_rule"])).parquet(
            f"{root}/snapshot/{name}"
        )
        bad = spark.read.schema(schema).parquet(f"{root}/quarantine/{name}")
        stored[name] = ok.select(F.lit(None).cast("string").alias("failed_rule")).unionByName(
            bad.select("failed_rule")
        )
    read = None
    for name in schemas:
        rows = getattr(tables, name).agg(F.count(F.lit(1)).alias("input_rows")).withColumn("table_name", F.lit(name))
        read = rows if read is None else read.unionByName(rows)
    return read.join(ingest_counts(stored).drop("input_rows"), "table_name").select(
        "table_name", "input_rows", "accepted_rows", "rejected_rows"
    )
