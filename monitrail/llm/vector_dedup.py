"""Near-duplicate embeddings by comparing all vectors that share a label.

Vectors of 64 numbers and more are mostly about equally far from each other, so no grid or tree leaves
out many pairs, and copying vectors to all the places where they could meet a partner costs more than it
saves. Here each vector is packed once into a chunk of its label, and chunks meet each other in a nested
loop that reads the packed table again and shuffles nothing. Two chunks are compared by one matrix product
in single precision. Only cosines within its rounding error of the threshold are taken again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.llm.buckets import bucket_starts
from monitrail.llm.components import connected_components
from monitrail.session import materialize

# Vectors in a chunk, and how many of them are compared with another chunk at once.
CHUNK_ROWS, STRIP = 2_000, 500
# Pairs checked in double precision at a time.
PAIRS = 50_000
# Pairs of chunks that are handed to Python at once.
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
PAIRS_OF_CHUNKS = 16


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the unit vectors in ``left`` and ``right`` whose cosine is at least ``least``, some at a time."""
    error = (left.shape[1] + 8) * 2.0**-23
    single, across = left.astype(np.float32), right.astype(np.float32).T
    for a in range(0, len(left), STRIP):
        cosines = (single[a : a + STRIP] @ across).ravel()
        at = np.flatnonzero(cosines >= least - error)
        unsure = np.flatnonzero(cosines[at] <= least + error)
        i, j = at // len(right) + a, at % len(right)
        near = np.ones(len(at), dtype=bool)
        for b in range(0, len(unsure), PAIRS):
            some = unsure[b : b + PAIRS]
            near[some] = np.einsum("ij,ij->i", left[i[some]], right[j[some]]) >= least
        yield i[near], j[near]


def _unpacked(rows: bytes, numbers: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers of a chunk and its vectors, scaled to length one."""
    row = np.frombuffer(rows, np.int64)
    kind = np.float32 if len(numbers) == 4 * len(row) * size else np.float64
    return row, _units(np.frombuffer(numbers, kind).astype(np.float64).reshape(-1, size))


def _least_members(pairs: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each of ``size`` members the smallest that its pairs lead to."""
    labels = np.arange(size)
    while True:
        before = labels.copy()
        for i, j in pairs:
            low = np.minimum(labels[i], labels[j])
            np.minimum.at(labels, i, low)
            np.minimum.at(labels, j, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def vector_groups(
    vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per row of ``vectors``: how many others it is linked to, and its group.

    Vectors are linked when their (integer) labels are equal, they have the same length and their
    cosine, in double precision, is at least ``least_cosine``. Columns: the id, ``n_links``,
    ``component_id`` (smallest id that links reach) and ``kept`` (true for the one row that stays of
    each group). Vectors that are null, empty, zero or hold null or non-finite numbers, and those
    without a label, are linked to nothing. A repeated row is a vector of its own.
    """
    usable = (
        F.col("_label").isNotNull()
        & F.exists("_vector", lambda x: x != 0)
        & ~F.exists("_vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    rows = materialize(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("_id"),
            F.col(label_col).cast("long").alias("_label"),
            F.col(vector_col).cast("array<double>").alias("_vector"),
        ),
        "vectors",
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = bucket_starts(pa.Table.from_batches([batch]), ["label", "size"]) if batch.num_rows else []
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                for at in range(a, b, CHUNK_ROWS):
                    some = batch.slice(at, min(CHUNK_ROWS, b - at))
                    row, numbers = some.column("row").to_numpy(), some.column("vector").flatten().to_numpy()
                    short = numbers.astype(np.float32)
                    # Most embeddings are single-precision numbers, which take half the room.
                    numbers = short if (short == numbers).all() else numbers
                    values = [some.column("label")[0].as_py(), some.column("size")[0].as_py(), row[0], row.tobytes(), numbers.tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["label", "size", "chunk", "rows", "numbers"])

    sized = rows.where(F.coalesce(usable, F.lit(False))).select(
        F.col("_label").alias("label"), F.size("_vector").cast("long").alias("size"), "row", F.col("_vector").alias("vector")
    )
    order = ["label", "size", "row"]
    chunks = materialize(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "label long, size long, chunk long, rows binary, numbers binary"),
        "vector-chunks",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, chunk, rows_a, numbers_a, other, rows_b, numbers_b in zip(*(c.to_pylist() for c in batch.columns)):
                row, left = _unpacked(rows_a, numbers_a, size)
                same = chunk == other
                other_row, right = (row, left) if same else _unpacked(rows_b, numbers_b, size)
                pairs = []
                for i, j in _links(left, right, least_cosine):
                    keep = i < j if same else slice(None)
                    if len(i[keep]):
                        pairs.append((i[keep], j[keep] + (0 if same else len(row))))
                if pairs:
                    members = row if same else np.concatenate([row, other_row])
                    links = sum(np.bincount(np.concatenate(p), minlength=len(members)) for p in pairs)
                    linked = np.flatnonzero(links)
                    first = members[_least_members(pairs, len(members))[linked]]
                    yield pa.RecordBatch.from_arrays([pa.array(members[linked]), pa.array(first), pa.array(links[linked])], ["a", "b", "n"])

    others = chunks.select("label", "size", *(F.col(c).alias(f"other_{c}") for c in ("chunk", "rows", "numbers")))
    # Two different chunks meet twice in the loop. A hash says which time counts, which spreads the work evenly.
    order_drawn = F.pmod(F.xxhash64(F.least("chunk", "other_chunk"), F.greatest("chunk", "other_chunk")), F.lit(2)) == 0
    once = (F.col("chunk") == F.col("other_chunk")) | ((F.col("chunk") < F.col("other_chunk")) == order_drawn)
    met = chunks.join(others.hint("shuffle_replicate_nl"), ["label", "size"]).where(once)
    met = met.select("size", "chunk", "rows", "numbers", "other_chunk", "other_rows", "other_numbers")
    spark = vectors.sparkSession
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, PAIRS_OF_CHUNKS)
    try:
        found = materialize(met.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    finally:
        spark.conf.set(BATCH, before)
    counted = found.groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    named = rows.select("row", "_id").join(connected_components(found.select("a", "b")).withColumnRenamed("node", "row"), "row", "left")
    grouped = named.join(counted, "row", "left").withColumn("_group", F.coalesce("component", "row"))
    first_of = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), F.col("row").alias("row")))
    firsts = materialize(grouped.groupBy("_group").agg(first_of.alias("_first")), "vector-groups")
    return grouped.join(firsts, "_group").select(
        F.col("_id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("_first.id").alias("component_id"),
        (F.col("row") == F.col("_first.row")).alias("kept"),
    )
