"""Deal documents into shards in random order by a two-pass external shuffle.

The first pass scatters the documents over buckets by a seeded hash, so that each bucket is a random
part of the corpus that fits into memory. The second pass puts each bucket into random order by a
Fisher-Yates shuffle and writes it. The buckets in a row are one random order of the whole corpus,
which is cut into shards of equal numbers of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.llm.running import with_total_before
from monitrail.session import materialize

# Bytes of text in a bucket.
BUCKET_BYTES = 64_000_000


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, seed: int = 7, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``docs`` into a new folder ``path``, one subfolder per shard, and read them back.

    Columns: ``doc``, the document with all its columns, ``slot``, its place in the shard from 0, and
    ``shard``. The shards' numbers of documents differ by one at most. Rows of a file are in the order
    of their slots, and so are a shard's files by name. The order depends on the documents and ``seed`` only, so a lost
    task or a rerun gives the same shards. Null and empty texts are documents like any other, and so is
    each of several equal rows. Columns of type map are not supported.
    """
    row = F.xxhash64(F.lit(seed), *docs.columns)
    sizes = materialize(docs.select(row.alias("row"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("size")), "sizes")
    rows, size = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    counts = sizes.groupBy(F.pmod("row", F.lit(buckets)).alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    before = materialize(with_total_before(counts, [F.col("bucket")], "count", "before").select("bucket", "before"), "bucket-starts")

    scattered = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).withColumn("bucket", F.pmod("row", F.lit(buckets)))
    dealt = scattered.join(before, "bucket").repartitionById(buckets, F.col("bucket").cast("int"))

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one bucket, which it puts in order itself: a sort in Spark before this step and
        # one after it can block each other when memory is short.
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        order = np.random.default_rng([seed, table["bucket"][0].as_py()]).permutation(np.argsort(table["row"].to_numpy(), kind="stable"))
        place = np.arange(len(order)) + table["before"][0].as_py()
        yield from pa.table({"doc": table["doc"].take(pa.array(order)), "place": place}).to_batches()

    fields = [T.StructField("doc", docs.schema), T.StructField("place", T.LongType())]
    placed = dealt.select("bucket", "before", "row", "doc").mapInArrow(shuffle, T.StructType(fields))
    shard = F.expr(f"place * {shards} div {max(rows, 1)}").cast("int")
    first = F.expr(f"(cast(shard as long) * {rows} + {shards - 1}) div {shards}")
    out = placed.withColumn("shard", shard).select("doc", (F.col("place") - first).alias("slot"), "shard")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(out.schema).parquet(path)
