"""Row numbering that scales past a single hot group.

``row_number()`` over ``partitionBy(subject)`` sends all rows of a subject to one task. One
long-stay patient can hold a large share of every sample table, so positions are computed in two
steps instead: rows are split into buckets that follow the sort order (a fixed time grid), each
bucket is numbered on its own, and the row counts of earlier buckets are added as an offset.
Only the per-bucket count table, a few rows per subject and day, is ever ordered per subject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monitrail.session import materialize

_BUCKET = "_bucket"
_OFFSET = "_offset"


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    position: str = "position",
    limit: int | None = None,
) -> DataFrame:
    """Add ``position``, equal to ``row_number()`` over ``partitionBy(*by).orderBy(*order)``.

    ``bucket`` must never decrease along ``order`` within a group (for ascending time order, the
    index of the row's window on a fixed grid). With ``limit`` only the first ``limit`` rows of
    each group are kept, and buckets that lie wholly past the limit are never numbered.
    """
    by = list(by)
    b = df.withColumn(_BUCKET, bucket)
    counts = b.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    if limit is not None:
        offsets = offsets.where(F.col(_OFFSET) < F.lit(limit))
    joined = b.join(offsets, [*by, _BUCKET], "inner")
    within = Window.partitionBy(*by, _BUCKET).orderBy(*order)
    out = joined.withColumn(position, (F.col(_OFFSET) + F.row_number().over(within)).cast("long"))
    if limit is not None:
        out = out.where(F.col(position) <= F.lit(limit))
    return out.drop(_BUCKET, _OFFSET)


def number_all(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows of ``df`` from 1 in ``order``.

    The rows are range-partitioned by ``order`` itself, so they spread over many tasks whatever the values are.
    """
    dealt = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "numbered")
    return number_rows(dealt, [], order, F.col("_range"), position).drop("_range")
