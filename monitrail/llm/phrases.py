"""Mine collocations: phrases whose words occur together more often than apart.

Counting all phrases of a large corpus directly would repeat the work for every copy of a passage.
Prefix-free parsing counts a repeated stretch of text once. Texts are cut at words that their own
hash picks as triggers, so equal stretches are cut alike wherever they are. Each chunk reaches
``max_words - 1`` words into the next one; a phrase that begins in that overlap counts with the
next chunk, every other with this one, so none is lost or counted twice. The distinct chunks and
their frequencies form a dictionary, and phrases are counted inside it, weighted by frequency.

A phrase can't be more frequent than a part of it. So phrases of n words are only counted when both
their parts of n - 1 words may be frequent, which a bitmap of hashes tells. It lets some rare ones
pass but never stops a frequent one, and counts are always taken over the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.llm.ranking import first_rows
from monitrail.llm.windows import BASE, INVERSE, powers
from monitrail.session import materialize

# A-Z in lower case, and the marks that end a piece of text as line feeds.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n")
# One word in this many is a trigger.
TRIGGER_EVERY = 16
# The largest bitmap, in bits. More frequent phrases than it can tell apart are handled in parts.
BITMAP_BITS = 1 << 29
CHUNKS_AT_ONCE = 50_000


def chunks(words: list[bytes], overlap: int, every: int = TRIGGER_EVERY) -> Iterator[tuple[bytes, int]]:
    """The chunks of a piece of text, each with the number of words that count with it."""
    begin = 0
    for i in range(1, len(words) - overlap):
        if crc32(words[i]) % every == 0:
            yield b" ".join(words[begin : i + overlap]), i - begin
            begin = i
    yield b" ".join(words[begin:]), len(words) - begin


def chunk_dictionary(docs: DataFrame, overlap: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The distinct chunks of each language: ``lang, chunk, own`` (words that count here) and ``times``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, bytes, int]] = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for piece in text.as_py().translate(PIECES).split(b"\n"):
                    words = piece.split()
                    if words:
                        rows += [(lang, *chunk) for chunk in chunks(words, overlap)]
                if len(rows) >= CHUNKS_AT_ONCE:
                    yield as_batch(rows)
                    rows = []
            if rows:
                yield as_batch(rows)

    def as_batch(rows: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
        lang, chunk, own = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(chunk, pa.binary()), pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(parse, "lang string, chunk binary, own int").groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))


class Spans:
    """The words of a column of chunks, which are joined into one byte string."""

    def __init__(self, column: pa.BinaryArray):
        edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        edges = (edges - edges[0]).astype(np.int64)
        spaces = np.flatnonzero(self.data == 32)
        self.starts = np.sort(np.concatenate([edges[:-1], spaces + 1]))
        self.ends = np.sort(np.concatenate([edges[1:], spaces]))
        self.first = np.searchsorted(self.starts, edges[:-1])
        self.sizes = np.diff(np.append(self.first, len(self.starts)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, the same wherever the span is."""
        size = len(self.data)
        sums = np.append(np.uint64(0), np.cumsum((self.data + np.uint64(1)) * powers(BASE, size)))
        return (sums[ends] - sums[starts]) * powers(INVERSE, size + 1)[starts] * BASE


class LikelyPhrases:
    """A bitmap of the hashes of frequent phrases; of several, this is number ``part``."""

    def __init__(self, bits: int, part: int, parts: int, cells: dict[int, bytes]):
        self.shift, self.part, self.parts = np.uint64(64 - bits.bit_length() + 1), part, np.uint64(parts)
        self.bitmap = np.frombuffer(b"".join(cells.get(i, bytes(4096)) for i in range(1, bits // 32768 + 1)), np.uint8)

    def here(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % self.parts == self.part

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> self.shift
        return (self.bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def likely_phrases(frequent: DataFrame) -> list[LikelyPhrases]:
    """Bitmaps of the phrases in ``frequent``, 8 bits or more for each; several if one would be too large."""
    wanted = max(32768, 1 << (frequent.count() * 8).bit_length())
    bits, parts = min(wanted, BITMAP_BITS), max(1, wanted // BITMAP_BITS)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
            spans = Spans(column)
            hashes = spans.hashes(edges[:-1] - edges[0], edges[1:] - edges[0])
            slot = (hashes >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
            part = (hashes % np.uint64(parts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(slot + 1), pa.array(part)], ["slot", "part"])

    marked = materialize(
        frequent.select(F.col("phrase").cast("binary"))
        .mapInArrow(slots, "slot long, part int")
        .groupBy("part", F.bitmap_bucket_number("slot").alias("cell"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")),
        "likely-phrases",
    )
    return [
        LikelyPhrases(bits, part, parts, {r["cell"]: bytes(r["bits"]) for r in marked.where(F.col("part") == part).toLocalIterator()})
        for part in range(parts)
    ]


def count_phrases(dictionary: DataFrame, words: int, likely: LikelyPhrases | None = None) -> DataFrame:
    """Occurrences of the phrases of ``words`` words: ``lang, phrase, a``.

    With ``likely``, only phrases whose first part of one word less is in that bitmap.
    """

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = Spans(batch.column(1))
            chunk = np.repeat(np.arange(batch.num_rows), spans.sizes)
            nth = np.arange(len(chunk)) - spans.first[chunk]
            begin = np.flatnonzero((nth < batch.column(2).to_numpy()[chunk]) & (nth + words <= spans.sizes[chunk]))
            end = begin + words - 1
            if likely:
                head = spans.hashes(spans.starts[begin], spans.ends[end - 1])
                tail = spans.hashes(spans.starts[begin + 1], spans.ends[end])
                wanted = likely.here(head) & likely.has(head) & (~likely.here(tail) | likely.has(tail))
                begin, end = begin[wanted], end[wanted]
            data = spans.data.tobytes()
            found = [data[a:b] for a, b in zip(spans.starts[begin].tolist(), spans.ends[end].tolist())]
            whose = pa.array(chunk[begin])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(whose), pa.array(found, pa.binary()), batch.column(3).take(whose)], ["lang", "phrase", "times"]
            )

    found = dictionary.select("lang", "chunk", "own", "times").mapInArrow(phrases, "lang string, phrase binary, times long")
    return found.groupBy("lang", "phrase").agg(F.sum("times").alias("a"))


def frequent_phrases(dictionary: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in their language: ``lang, phrase, words, a``."""
    levels: list[DataFrame] = []
    for words in range(1, max_words + 1):
        likely = likely_phrases(levels[-1]) if levels else [None]
        counted = reduce(DataFrame.unionByName, [count_phrases(dictionary, words, part) for part in likely])
        frequent = counted.where(F.col("a") >= min_count).select("lang", F.col("phrase").cast("string"), F.lit(words).alias("words"), "a")
        levels.append(materialize(frequent, "frequent-phrases"))
    return reduce(DataFrame.unionByName, levels)


def _big(count: str) -> Column:
    """A count as a decimal whose products are exact."""
    return F.col(count).cast("decimal(18,0)")


def collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; a phrase is 2 to
    ``max_words`` words in a row of one piece, found ``min_count`` times (``a``) or more. It is scored by
    its weakest cut in two: a million times ``a * a / (l * r)``, rounded down, where ``l`` and ``r`` are
    the counts of the two sides; the first of equal cuts counts. Phrases that make up a part of a longer one at least
    ``covered_percent`` of the times are left out. ``n`` is the number of words in the language.
    Null texts are empty, documents without a language form the language ``und``, and repeated rows
    are documents of their own.
    """
    dictionary = materialize(chunk_dictionary(docs, max_words - 1, text_col, lang_col), "chunks")
    found = frequent_phrases(dictionary, max_words, min_count)
    candidates = found.where("words > 1")
    sides = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    for side, phrase in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - words)")):
        counts = found.select("lang", F.col("phrase").alias("_side"), F.col("a").alias(side))
        sides = sides.withColumn("_side", F.expr(phrase)).join(counts, ["lang", "_side"]).drop("_side")
    score = F.call_function("div", _big("a") * _big("a") * F.lit(1_000_000).cast("decimal(7,0)"), _big("l") * _big("r"))
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = sides.groupBy("lang", "phrase", "a").agg(cut)

    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " ")
            ),
        )
    )
    longer = candidates.where("words > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("_longer"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    free = F.coalesce(F.col("_longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = first_rows(kept, ["lang"], order, top, F.pmod(F.xxhash64("phrase"), F.lit(64)))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
