"""Comparing the members of buckets in bounded memory, however large a bucket is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.session import materialize


def split_large_buckets(members: DataFrame, bucket: list[str], member: str, limit: int) -> DataFrame:
    """Cut buckets of more than ``limit`` members into parts and pair the parts up.

    A large bucket is dealt into parts of about ``limit`` members by a hash of ``member``. Each
    part meets every other part, and itself, in a bucket of its own, so any two members still meet
    while no task holds more than two parts. ``members`` gains ``_part``, the member's own part, and
    ``_first`` and ``_second``, the parts that meet: rows alike in ``bucket`` and these two belong
    together. Two members of one part meet in several places; the one to count is where
    ``_first`` equals ``_second``.
    """
    large = materialize(
        members.groupBy(*bucket).count().where(F.col("count") > limit).withColumn("_parts", F.ceil(F.col("count") / limit).cast("int")).drop("count"),
        "large-buckets",
    )
    parts = F.coalesce("_parts", F.lit(1))
    return (
        members.join(large, bucket, "left")
        .withColumn("_part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("_first", F.least("_part", "_other"))
        .withColumn("_second", F.greatest("_part", "_other"))
        .drop("_parts", "_other")
    )


def whole_buckets(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[pa.Table]:
    """Regroup sorted record batches into tables of about ``rows`` rows that never cut a bucket."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size >= rows:
            table = pa.concat_tables(held).combine_chunks()
            starts = bucket_starts(table, keys)
            if starts[-1] > 0:
                yield table.slice(0, int(starts[-1]))
                table = table.slice(int(starts[-1]))
            held, size = [table], table.num_rows
    if size:
        yield pa.concat_tables(held).combine_chunks()


def bucket_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new bucket begins in a table sorted by ``keys``."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def compare_buckets(
    members: DataFrame, keys: list[str], order: list[str], compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Bring the rows of each bucket together and apply ``compare`` to many buckets at a time.

    ``compare`` gets a table of whole buckets and the positions where they begin.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, keys):
            yield compare(table, bucket_starts(table, keys))

    return members.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
