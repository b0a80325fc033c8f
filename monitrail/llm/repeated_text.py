"""Remove passages that an earlier document already has, by sorting suffixes up to a fixed depth.

A passage repeats when its first ``width`` bytes, the depth that matters, start in two documents.
Suffixes are sorted by most-significant-digit passes. In each pass a suffix is keyed by a digit, a
string inside its first ``width`` bytes; the passes use longer and longer digits, and the last one
the whole ``width`` bytes. Suffixes that are alone with their digit are unique and leave the sort,
so each pass handles few of those before.

The digit of a suffix is the one with the smallest hash within reach. Neighbouring suffixes mostly
share it, so a whole run of them is one row. If two runs with equal digits are equal throughout,
all their suffixes are decided at once; only digits with different runs go on to the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monitrail.llm.windows import Windows
from monitrail.session import materialize

WIDTH = 50
DIGITS = (16, 34, WIDTH)
# Bytes of text handled at a time.
BATCH_BYTES = 400_000
BLOCK_BITS = 32768
NO_ID = 2**63 - 1
# The most suffixes that one row of a run can hold.
LONGEST = 2**24 - 1


def _contested(found: DataFrame, max_bits: int) -> np.ndarray:
    """A bitmap of the digits that need another pass, of at most ``max_bits`` bits.

    It may mark other digits as well. Their suffixes are sorted once more than needed.
    """
    digits = found.where("doc IS NULL").select("digit").distinct()
    blocks = max(1, min(max_bits, digits.count() * 32) // BLOCK_BITS)
    place = F.pmod("digit", F.lit(blocks * BLOCK_BITS))
    rows = (
        digits.select(F.floor(place / BLOCK_BITS).alias("block"), (place % BLOCK_BITS).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bits = np.zeros((blocks, BLOCK_BITS // 8), dtype=np.uint8)
    for row in rows:
        bits[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def _marked(bits: np.ndarray, digits: np.ndarray) -> np.ndarray:
    place = np.mod(digits.view(np.int64), len(bits) * 8)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _runs(texts: list[bytes], ids: np.ndarray, digits: tuple[int, ...], marks: list[np.ndarray]) -> pa.RecordBatch | None:
    """The runs of suffixes that take part in this pass."""
    wanted = None
    for digit, contested in zip(digits, [None, *marks]):
        windows = Windows(texts, WIDTH, digit)
        if not len(windows.hashes):
            return None
        if contested is not None:
            wanted &= _marked(contested, anchors)
            if not wanted.any():
                return None
        anchors = windows.anchors()
        if wanted is None:
            wanted = windows.inside(anchors)
    first, size = windows.runs(anchors, wanted)
    text = np.searchsorted(windows.begins, first, side="right") - 1
    # Empty texts share their begin with the next one, which is the last of them.
    # A longer run takes several rows, which share the hash of the whole run and so are decided alike.
    rows = -(-size // LONGEST)
    run = np.repeat(np.arange(len(first)), rows)
    before = LONGEST * (np.arange(len(run)) - np.repeat(np.cumsum(rows) - rows, rows))
    place = (first - windows.begins[text])[run] + before << 24 | np.minimum(size[run] - before, LONGEST)
    columns = [anchors[first].view(np.int64)[run], windows.span_hashes(first, size).view(np.int64)[run], ids[text][run], place]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digit", "span", "doc", "place"])


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], np.ndarray]]:
    texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
    ids, begin, held = batch.column("doc").to_numpy(), 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= BATCH_BYTES or i == len(texts) - 1:
            yield texts[begin : i + 1], ids[begin : i + 1]
            begin, held = i + 1, 0


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by digit, span and document: those that an earlier document has, and the digits to look at again.

    Only the last row's digit, span and first document are carried on, so a passage that very many
    documents share needs no more memory than any other.
    """
    last_digit = last_span = first_doc = None
    for batch in batches:
        if not batch.num_rows:
            continue
        digit, span, doc, place = (batch.column(c).to_numpy() for c in ("digit", "span", "doc", "place"))
        new_digit = np.append(digit[0] != last_digit, digit[1:] != digit[:-1])
        new_span = new_digit | np.append(span[0] != last_span, span[1:] != span[:-1])
        starts = np.flatnonzero(new_span)
        firsts = np.append(0 if first_doc is None else first_doc, doc[starts])[np.cumsum(new_span)]
        again = np.unique(digit[new_span & ~new_digit])
        repeated = doc > firsts
        last_digit, last_span, first_doc = digit[-1], span[-1], firsts[-1]
        docs = pa.array(np.append(doc[repeated], np.zeros(len(again), np.int64)), mask=np.arange(repeated.sum() + len(again)) >= repeated.sum())
        values = [np.append(digit[repeated], again), np.append(place[repeated], np.zeros(len(again), np.int64))]
        yield pa.RecordBatch.from_arrays([pa.array(values[0]), docs, pa.array(values[1])], ["digit", "doc", "place"])


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = 2**28) -> DataFrame:
    """Runs of suffixes whose first bytes also start in a document with a smaller id: ``doc``, ``place``.

    ``place`` holds the first suffix's byte times 2**24 plus the number of suffixes.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    marks: list[np.ndarray] = []
    repeated = None
    for level in range(len(DIGITS)):
        shared = docs.sparkSession.sparkContext.broadcast(marks)

        def scan(batches: Iterator[pa.RecordBatch], digits=DIGITS[: level + 1], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, ids in _batches(batch):
                    rows = _runs(part, ids, digits, shared.value)
                    if rows is not None:
                        yield rows

        runs = texts.mapInArrow(scan, "digit long, span long, doc long, place long")
        ordered = runs.repartition("digit").sortWithinPartitions("digit", "span", "doc")
        found = materialize(ordered.mapInArrow(_decide, "digit long, doc long, place long"), "repeated-runs")
        decided = found.where("doc IS NOT NULL").select("doc", "place")
        repeated = decided if repeated is None else repeated.unionByName(decided)
        if level + 1 < len(DIGITS):
            marks = [*marks, _contested(found, max_bits)]
    return repeated


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: what remains of its text once passages of earlier documents are removed.

    Texts are taken as UTF-8 bytes. A byte is removed when a string of 50 bytes that covers it also
    starts in a document with a smaller id, judged on the texts as they come in. Columns: the id,
    ``n_bytes``, ``n_removed``, ``spans`` (removed stretches as ``start`` and ``stop``) and ``kept``
    (the bytes that remain). Null counts as empty. Ids must be whole numbers; a null id counts as
    the largest, and rows that repeat an id share their removals.
    """
    found = repeated_runs(docs, id_col, text_col).groupBy("doc").agg(F.collect_list("place").alias("places"))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    joined = texts.join(found, F.coalesce(F.col("_id").cast("long"), F.lit(NO_ID)) == found["doc"], "left")

    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, places):
            data = text.encode("utf-8", "surrogatepass")
            if runs is None:
                rows.append((len(data), 0, [], data))
                continue
            runs = np.asarray(runs, dtype=np.int64)
            start = runs >> 24
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(start, len(data)), 1)
            np.add.at(change, np.minimum(start + (runs & (1 << 24) - 1) + WIDTH - 1, len(data)), -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
            spans = [{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "spans", "kept"])

    kind = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"
    return joined.withColumn("_cut", F.pandas_udf(cut, kind)("_text", "places")).select(F.col("_id").alias(id_col), "_cut.*")
