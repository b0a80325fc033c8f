"""The first rows of every group, without one task seeing all rows of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, by: list[str], order: list[Column], limit: int, spread: Column, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows of each group in ``order``, numbered from 1 in ``name``.

    Each group is dealt into parts by ``spread``, a number from 0 to 63. Only the first rows of
    each part are compared in the end, so no task handles more than 64 times ``limit`` rows of a group there.
    """
    parts = Window.partitionBy(*by, "_spread").orderBy(*order)
    best = df.withColumn("_spread", spread).withColumn(name, F.row_number().over(parts)).where(F.col(name) <= limit).drop("_spread")
    return best.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(name) <= limit)
