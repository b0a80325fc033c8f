"""Running totals over a whole table in a given order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monitrail.session import materialize


def with_total_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows that sort before the row.

    Rows are range-partitioned by ``order``, so each partition holds one stretch of the sorted
    table. A stretch is summed on its own and the sums of earlier stretches are added; only one
    row per partition is ever looked at together. Rows that tie in ``order`` follow each other in
    any sequence. A null value counts as zero.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stretches = materialize(
        df.repartitionByRange(parts, *order).withColumn("_stretch", F.spark_partition_id()), "stretches"
    )
    sums = stretches.groupBy("_stretch").agg(F.sum(value).alias("_sum"))
    earlier = sums.select(
        "_stretch",
        F.coalesce(
            F.sum("_sum").over(Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_earlier"),
    )
    inside = Window.partitionBy("_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        stretches.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(F.broadcast(earlier), "_stretch")
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .drop("_stretch", "_inside", "_earlier")
    )
