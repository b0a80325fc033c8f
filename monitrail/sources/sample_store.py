"""Sample tables stored so that a pass reads little more than each subject's new part.

The store has one folder per bucket of patients, and a file covers few days. A pass that knows from
when on each patient is wanted opens only the buckets of those patients and skips row groups that
are older than the bucket needs. A patient who is new to the cohort, and wants years of history, widens
the read of one bucket and of no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.functions.timefn import grid_index

BUCKET = "patient_bucket"
PATIENT_BUCKETS = 256
# Buckets with similar starts are read together, in this many scans at most.
SCANS = 8


def patient_bucket(patient_id: str | Column = "patient_id") -> Column:
    """The bucket of a patient."""
    return F.pmod(F.xxhash64(patient_id), F.lit(PATIENT_BUCKETS)).cast("int")


def add_samples(samples: DataFrame, path: str) -> None:
    """Add sample rows to the store under ``path``; the first call creates it.

    Rows are dealt by bucket and week, so that a patient who has a large share of all samples is
    written by many tasks, and sorted by time in each file.
    """
    dealt = samples.withColumn(BUCKET, patient_bucket()).withColumn("_week", grid_index("ts", 24 * 7))
    dealt.repartition(BUCKET, "_week").sortWithinPartitions(BUCKET, "ts").drop("_week").write.mode("append").partitionBy(BUCKET).parquet(path)


def stored_samples(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The samples of a store, with the bucket as a column."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)


def since(samples: DataFrame, starts: DataFrame) -> DataFrame:
    """Samples that can be at or after their patient's start; the caller still compares row by row.

    ``starts`` has ``patient_id`` and ``start_ts``. A plain table is read from the earliest start on. In a
    store each bucket is read from its own earliest start on; the driver gets one time per bucket.
    """
    earliest = F.min(F.unix_micros("start_ts")).alias("start")
    if BUCKET not in samples.columns:
        start = starts.agg(earliest).first()["start"]
        return samples if start is None else samples.where(F.col("ts") >= F.timestamp_micros(F.lit(start)))
    found = starts.groupBy(patient_bucket().alias("bucket")).agg(earliest).orderBy("start").collect()
    size = max(1, -(-len(found) // SCANS))
    scans = samples.where("false")
    for group in (found[i : i + size] for i in range(0, len(found), size)):
        inside = F.col(BUCKET).isin([r["bucket"] for r in group]) & (F.col("ts") >= F.timestamp_micros(F.lit(group[0]["start"])))
        scans = scans.unionByName(samples.where(inside))
    return scans.drop(BUCKET)
