"""Near-duplicate texts by SimHash, joined over the anchors of a covering code.

A text's fingerprint has 64 bits; bit i is set when it is set in more than half of the hashes of
the text's word shingles. Two texts are linked when their fingerprints differ in few bits.

To find the links without comparing all pairs, fingerprints meet at anchors. The 64 bits are cut
into halves; of two fingerprints at most ``max_distance`` = 4 or 5 bits apart, one half differs in
at most two bits. The anchors of a half are the words of the Hamming code of length 31 (which
leaves one bit of the half as it is). That code is perfect: every 31-bit word lies within
covering radius 1 of exactly one anchor. Two halves that differ in two bits have a midpoint one
bit away from both, and the anchor that covers the midpoint lies within radius + 1 of both. So
each half is copied to every anchor within that reach, 17 at most, and any linked pair meets.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.llm.buckets import compare_buckets, split_large_buckets
from monitrail.llm.components import connected_components
from monitrail.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASH_SEED = 42
# The largest distance at which one of the two halves is sure to differ in two bits or fewer.
MAX_DISTANCE = 5
# Buckets with more members than this are compared in parts.
BUCKET_ROWS = 20_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[n - 1 :].tolist())], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text_col`` as a signed 64-bit number."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, F.pandas_udf(of, "long")(F.col(text_col)))


def half_anchors(half: Column) -> Column:
    """The anchors within reach of a 32-bit half, as an array.

    The Hamming syndrome of the lower 31 bits is the XOR of the numbers (from 1) of the set bits.
    Flipping the bit that it names gives the nearest anchor; flipping two bits whose numbers XOR
    to it gives the anchors at distance two. Flipping the 32nd bit gives the one for a pair that
    differs there.
    """
    syndrome = F.lit(0)
    for k in range(5):
        covered = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        syndrome = syndrome.bitwiseOR(F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(covered))) % 2, k))

    def flipped(number: Column) -> Column:
        """A word with only the numbered bit set; none for number 0."""
        return F.element_at(F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(31))), number + 1)

    nearest = half.bitwiseXOR(flipped(syndrome))
    first = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i < i.bitwiseXOR(syndrome))
    second = F.transform(first, lambda i: half.bitwiseXOR(flipped(i)).bitwiseXOR(flipped(i.bitwiseXOR(syndrome))))
    return F.array_distinct(F.concat(F.array(nearest, nearest.bitwiseXOR(F.lit(1 << 31))), F.when(syndrome > 0, second).otherwise(F.array())))


def at_anchors(prints: DataFrame, name: str = "fingerprint") -> DataFrame:
    """One row per fingerprint and anchor in reach: ``anchor``, which also tells the half, and the fingerprint."""
    low = F.col(name).bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(name, 32)
    both = F.concat(half_anchors(low), F.transform(half_anchors(high), lambda a: a.bitwiseOR(F.lit(1 << 32))))
    return prints.select(F.explode(both).alias("anchor"), name)


def near_links(values: np.ndarray, starts: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near values of each bucket; ``starts`` tells where buckets begin.

    In a small bucket every near pair is a link. In a large one each value found near another
    leaves the search, so a group of near copies gives one link per member instead of all pairs.
    """
    sizes = np.diff(np.append(starts, len(values)))
    left, right = [], []
    remaining = np.repeat(starts + sizes, sizes) - np.arange(len(values))
    small = np.repeat(sizes <= 64, sizes)
    at = np.flatnonzero(small & (remaining > 1))
    shift = 1
    while len(at):
        near = at[np.bitwise_count(values[at] ^ values[at + shift]) <= max_distance]
        left.append(values[near])
        right.append(values[near + shift])
        shift += 1
        at = at[remaining[at] > shift]
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        rest = values[start : start + size]
        todo: list[np.uint64] = []
        while len(rest):
            if not todo:
                todo.append(rest[0])
                rest = rest[1:]
            one = todo.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), one))
                right.append(found)
                todo.extend(found)
                rest = rest[~near]
    none = np.empty(0, dtype=np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_fingerprints(prints: DataFrame, max_distance: int = 4, name: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` between different values of ``prints`` that join all near ones, directly or by way of others."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    met = split_large_buckets(at_anchors(prints, name), ["anchor"], name, BUCKET_ROWS)

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        a, b = near_links(table.column(name).to_numpy().view(np.uint64), starts, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return compare_buckets(met, ["anchor", "_first", "_second"], [], compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per row of ``docs``: the id, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` bits reach. Texts
    without words, null ones too, have fingerprint 0 and are linked like any other. Null ids take
    part; a component without any other id has a null ``component_id``.
    """
    printed = materialize(fingerprints(docs.select(id_col, text_col), text_col, shingle_words).select(id_col, "fingerprint"), "fingerprints")
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min(id_col).alias("_least")), "distinct-fingerprints")
    joined = connected_components(near_fingerprints(distinct.select("fingerprint")))
    named = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_component")
    )
    least = named.groupBy("_component").agg(F.min("_least").alias("component_id"))
    # A table of its own, so that the join can split a fingerprint that many documents share.
    groups = materialize(named.join(least, "_component").select("fingerprint", "component_id"), "fingerprint-groups")
    return printed.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Of rows that repeat an id one stays. Rows without an id can't be told apart and stay.
    """
    groups = simhash_groups(docs, id_col, text_col, **options)
    gone = materialize(groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")).distinct(), "near-duplicates")
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_key"))
    left = whole.join(gone, F.col("_key") == F.col("_gone"), "left_anti")
    repeated = materialize(
        groups.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_again")).count().where("count > 1").select("_again"), "repeated-ids"
    )
    once = left.join(repeated, F.col("_key") == F.col("_again"), "left_anti")
    again = left.join(repeated, F.col("_key") == F.col("_again"), "left_semi").dropDuplicates(["_key"])
    return once.unionByName(again).select("_doc.*")
