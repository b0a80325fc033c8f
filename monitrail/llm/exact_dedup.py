"""Exact duplicates of texts, found with a Bloom filter so that single texts are never shuffled.

Two texts are equal when they are identical after replacing each run of ASCII white space by one
space. The first pass hashes every text and records in a blocked Bloom filter which cells were hit
more than once. The second pass tests every hash against that filter: a text whose cells are not
all marked occurs once and passes straight through. Only the others, possible repeats, are shuffled
and grouped by their full SHA-256, so a false hit of the filter costs a little work but no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.session import materialize

SPACES = "[\\x20\\x09-\\x0D]+"
# Bits of one filter block: the size of Spark's bitmap aggregate.
BLOCK_BITS = 32768


def text_digest(text: str | Column) -> Column:
    """SHA-256, in lower-case hex, of a text with its white space made uniform; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def _block(digest: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks))


def _cells(digest: str, probes: int) -> list[Column]:
    """The positions inside its block that a digest marks."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(probes)]


def _hit_cells(digests: DataFrame, digest: str, bits_per_row: int, probes: int, max_bits: int) -> tuple[DataFrame, int]:
    blocks = max(1, min(max_bits, digests.count() * bits_per_row) // BLOCK_BITS)
    return digests.select(_block(digest, blocks).alias("_block"), F.explode(F.array(*_cells(digest, probes))).alias("_cell")), blocks


def repeat_filter(
    digests: DataFrame, digest: str = "text_sha256", bits_per_row: int = 24, probes: int = 3, max_bits: int = 2**28
) -> tuple[DataFrame, int]:
    """The cells hit more than once, as one bitmap per block, and the number of blocks.

    The filter grows with the table up to ``max_bits`` (32 MB by default), which bounds what is
    broadcast. A table too large for that many bits only sends more single texts to the exact
    comparison.
    """
    hit, blocks = _hit_cells(digests, digest, bits_per_row, probes, max_bits)
    repeated = hit.groupBy("_block", "_cell").count().where("count > 1")
    return materialize(repeated.groupBy("_block").agg(F.bitmap_construct_agg("_cell").alias("_bits")), "filter"), blocks


def member_filter(
    values: DataFrame, value: str, bits_per_row: int = 24, probes: int = 3, max_bits: int = 2**28
) -> tuple[DataFrame, int]:
    """Like ``repeat_filter``, but with all cells that were hit: it proves that other values are not in ``values``."""
    hit, blocks = _hit_cells(values, value, bits_per_row, probes, max_bits)
    return materialize(hit.groupBy("_block").agg(F.bitmap_construct_agg("_cell").alias("_bits")), "filter"), blocks


def with_possible_repeat(
    df: DataFrame, marks: DataFrame, blocks: int, digest: str = "text_sha256", probes: int = 3, name: str = "_repeat"
) -> DataFrame:
    """``df`` with ``name``: false where the filter proves that a digest occurs once, or is not in it at all."""

    def marked(cell: Column) -> Column:
        byte = F.substring("_bits", (F.floor(cell / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (cell % 8).cast("int")) == 1

    all_marked = marked(_cells(digest, probes)[0])
    for cell in _cells(digest, probes)[1:]:
        all_marked = all_marked & marked(cell)
    return (
        df.withColumn("_block", _block(digest, blocks))
        .join(F.broadcast(marks), "_block", "left")
        .withColumn(name, F.coalesce(all_marked, F.lit(False)))
        .drop("_block", "_bits")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Columns: the id, ``keep_id`` (smallest id with an equal text), ``group_size`` (rows with an
    equal text), ``kept`` and ``text_sha256``. Null text counts as empty. Null ids sort last.
    Where a row is repeated with its id, exactly one of the copies is kept.
    """
    return _decisions(docs, id_col, text_col)[0]


def _decisions(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, int]:
    digests = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            text_digest(text_col).alias("text_sha256"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "digests",
    )
    marks, blocks = repeat_filter(digests)
    tested = with_possible_repeat(digests, marks, blocks)
    single = tested.where(~F.col("_repeat")).select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    possible = tested.where("_repeat")
    # Written as a table of its own so that the join below shuffles both sides and can split a
    # text that a large share of all documents repeats.
    groups = materialize(
        possible.groupBy("text_sha256").agg(
            F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_row")).alias("_first"),
            F.count("*").alias("group_size"),
        ),
        "groups",
    )
    repeated = possible.join(groups, "text_sha256").select(
        "_id", F.col("_first._id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_first._row")).alias("kept"), "text_sha256"
    )
    return single.unionByName(repeated).withColumnRenamed("_id", id_col), marks, blocks


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no document with a smaller id has, with all their columns.

    Documents that the filter proves single are passed on without a shuffle. Where a row is
    repeated with its id, one copy stays.
    """
    decisions, marks, blocks = _decisions(docs, id_col, text_col)
    rows = materialize(
        decisions.where("group_size > 1")
        .groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
        .agg(F.max("kept").alias("_stays"), F.count("*").alias("_copies")),
        "decided",
    )
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_key"), text_digest(text_col).alias("_sha"))
    tested = with_possible_repeat(whole, marks, blocks, "_sha")
    possible = tested.where("_repeat")

    def same(side: DataFrame) -> Column:
        return possible["_sha"].eqNullSafe(side["_sha"]) & possible["_key"].eqNullSafe(side["_id"])

    dropped_or_copied = rows.where("NOT _stays OR _copies > 1")
    copied = rows.where("_stays AND _copies > 1")
    stay = possible.join(dropped_or_copied, same(dropped_or_copied), "left_anti")
    one_of_copies = possible.join(copied, same(copied), "left_semi").dropDuplicates(["_key", "_sha"])
    return tested.where(~F.col("_repeat")).unionByName(stay).unionByName(one_of_copies).select("_doc.*")
