"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts one of ``UNITS`` units from the two before it: the most frequent words are units
of their own, and all other words are grouped into units by their ending. A word inside such a
group is predicted by its count. The vector predicted for a context is the sum of its units' vectors,
one table for each position; its product with a unit's output vector, plus a bias, is the unit's
score. Training only tells observed units from noise drawn by frequency, so it never sums over all
units. Scoring does: one matrix product gives every unit's score for a batch of contexts, which are
then normalised, so the probabilities of all words in a place add up to one.

Counts cover all training documents. The trigrams of units are counted first, and every round trains
on the whole table of counts in parallel and averages the parameters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER_BYTES = bytes(range(65)) + LOWER.encode() + bytes(range(91, 256))
SPACES = "[\\x20\\x09-\\x0D]+"
# Number 0 is the end of a text; it also stands for what precedes a text.
UNITS, WORD_UNITS = 256, 128
# Words whose counts every task holds; those of all others are joined.
HELD_WORDS = 50_000
DIMENSIONS, NOISE, BATCH, ROUNDS = 24, 8, 2048, 4
LEAST_BATCHES = 30
BATCH_BYTES = 3_000_000


def ending_unit(word: bytes) -> int:
    """The unit of a word that has none of its own."""
    return WORD_UNITS + (word[-1] * 31 + (word[-2] if len(word) > 1 else 0)) % (UNITS - WORD_UNITS)


@dataclass
class Words:
    """What every task knows of the training words."""

    counts: dict[bytes, int]  # of the most frequent words
    units: dict[bytes, int]
    texts: int
    tokens: int
    distinct: int
    in_unit: np.ndarray  # for each unit the tokens and distinct words in it, plus one for unseen words


@dataclass
class Parameters:
    first: np.ndarray
    second: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.first, self.second, self.output, self.bias]

    def log10_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Of every unit after each context, given as first * UNITS + second."""
        scores = (self.first[contexts // UNITS] + self.second[contexts % UNITS]) @ self.output.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over all texts, with A-Z in lower case."""
    words = docs.select(F.explode(F.split(text_col, SPACES)).alias("word")).where("word <> ''")
    spelled = words.groupBy("word").agg(F.count("*").alias("n"))
    return spelled.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _learn_words(counted: DataFrame, texts: int) -> Words:
    """Gathers a bounded number of words and one sum for each unit."""

    def by_unit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            unit = [ending_unit(w.encode()) for w in frame["word"]]
            sums = frame.assign(unit=unit, words=1).groupby("unit", as_index=False)[["n", "words"]].sum()
            yield sums[["unit", "n", "words"]]

    top = [(r["word"].encode(), r["n"]) for r in counted.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()]
    sums = counted.mapInPandas(by_unit, "unit int, n long, words long").groupBy("unit").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect()
    in_unit = np.ones(UNITS)
    for row in sums:
        in_unit[row["unit"]] += row["n"] + row["words"]
    units = {word: i + 1 for i, (word, _) in enumerate(top[: WORD_UNITS - 1])}
    for word, n in top[: WORD_UNITS - 1]:
        in_unit[ending_unit(word)] -= n + 1
    tokens = sum(r["n"] for r in sums) + texts
    return Words(dict(top), units, texts, tokens, sum(r["words"] for r in sums) + (texts > 0), in_unit)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[list[bytes]]]]:
    """The words of some texts at a time, and which rows they are."""
    texts, begin, held, words = batch.column("text").to_pylist(), 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES)
        words.append(data.split())
        held += len(data)
        if held >= BATCH_BYTES or i == len(texts) - 1:
            yield slice(begin, i + 1), words
            begin, held, words = i + 1, 0, []


class Tokens:
    """The tokens of some texts in a row, each text closed by an end."""

    def __init__(self, texts: list[list[bytes]], words: Words):
        self.sizes = np.array([len(t) + 1 for t in texts])
        coded = pa.array([w for t in texts for w in (*t, b"")], pa.binary()).dictionary_encode()
        self.words = coded.dictionary.to_pylist()
        self.index = coded.indices.to_numpy()
        self.of_word = np.array([words.units.get(w) or ending_unit(w) if w else 0 for w in self.words], dtype=np.int64)
        self.units = self.of_word[self.index]
        before = np.concatenate([[0, 0], self.units])
        # The end of one text also precedes the next; what lies further back is left out.
        second, first = before[1:-1], before[:-2].copy()
        first[second == 0] = 0
        self.contexts = first * UNITS + second


def _trigrams(docs: DataFrame, words: Words, text_col: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _parts(batch):
                tokens = Tokens(texts, words)
                codes, n = np.unique(tokens.contexts * UNITS + tokens.units, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _spread(units: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """A row for each row of ``units`` with its values, or ones, summed in the units' columns."""
    places = (np.arange(len(units))[:, None] * UNITS + units).ravel()
    return np.bincount(places, None if values is None else values.ravel(), len(units) * UNITS).reshape(len(units), UNITS)


def _weighted_batches(n: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All rows of a table of counts in random order, some at a time, with the weights of their counts.

    A row with a count above the mean is dealt over several places, so no batch is ruled by one
    row. The weights of a row add up to its count over the mean.
    """
    times = np.ceil(n / n.mean()).astype(np.int64)
    order = rng.permutation(np.repeat(np.arange(len(n)), times))
    weight = n / n.mean() / times
    for begin in range(0, len(order), BATCH):
        rows = order[begin : begin + BATCH]
        yield rows, weight[rows]


def _improved(start: Parameters, codes: np.ndarray, n: np.ndarray, share: np.ndarray, round_no: int) -> Parameters:
    """Parameters after noise-contrastive training on all of some trigram counts.

    Small tables are gone through several times, for at least ``LEAST_BATCHES`` steps.
    """
    rng = np.random.default_rng([round_no, len(codes)])
    p = [a.copy() for a in start.arrays()]
    squares = [np.full_like(a, 1e-4) for a in p]
    noise_sum, log_noise = np.cumsum(share), np.log(NOISE * share)
    passes = -(-LEAST_BATCHES * BATCH // int(np.ceil(n / n.mean()).sum()))
    for rows, weight in chain.from_iterable(_weighted_batches(n, rng) for _ in range(passes)):
        code = codes[rows]
        one, two = code // UNITS**2, code // UNITS % UNITS
        noise = np.minimum(np.searchsorted(noise_sum, rng.random((len(code), NOISE)) * noise_sum[-1], side="right"), UNITS - 1)
        units = np.concatenate([code[:, None] % UNITS, noise], axis=1)
        context = p[0][one] + p[1][two]
        score = np.take_along_axis(context @ p[2].T + p[3] - log_noise, units, axis=1)
        error = -1 / (1 + np.exp(-np.clip(score, -30, 30)))
        error[:, 0] += 1
        error *= weight[:, None]
        error = _spread(units, error)
        to_context = error @ p[2] / BATCH
        steps = [_spread(one[:, None]).T @ to_context, _spread(two[:, None]).T @ to_context, error.T @ context / BATCH, error.sum(axis=0) / BATCH]
        for a, square, step in zip(p, squares, steps):
            square += step**2
            a += 0.1 * step / np.sqrt(square)
    return Parameters(*p)


def train(trigrams: DataFrame, rounds: int = ROUNDS) -> Parameters:
    """Train on a table of trigram counts (``code``, ``n``); every round sees all of it."""
    share = np.full(UNITS, 1e-9)
    for row in trigrams.groupBy((F.col("code") % UNITS).alias("unit")).agg(F.sum("n").alias("n")).collect():
        share[row["unit"]] += row["n"]
    share /= share.sum()
    rng = np.random.default_rng(0)
    shapes = [(UNITS, DIMENSIONS)] * 3
    model = Parameters(*(rng.normal(0, 0.1, s) for s in shapes), np.log(share))
    for number in range(rounds):

        def improve(frames: Iterator[pd.DataFrame], start=model, number=number) -> Iterator[pd.DataFrame]:
            rows = pd.concat([pd.DataFrame({"code": [], "n": []}, dtype=np.int64), *frames])
            if len(rows):
                rows = rows.sort_values("code")
                better = _improved(start, rows["code"].to_numpy(), rows["n"].to_numpy(), share, number)
                flat = np.concatenate([a.ravel() for a in better.arrays()])
                yield pd.DataFrame({"place": np.arange(len(flat)), "value": flat * rows["n"].sum(), "weight": rows["n"].sum()})

        mean = F.sum("value") / F.sum("weight")
        parts = trigrams.mapInPandas(improve, "place int, value double, weight double").groupBy("place").agg(mean.alias("value"))
        flat = parts.orderBy("place").toPandas()["value"].to_numpy()
        if not len(flat):
            break
        cuts = np.cumsum([a.size for a in model.arrays()])[:-1]
        model = Parameters(*(x.reshape(a.shape) for x, a in zip(np.split(flat, cuts), model.arrays())))
    return model


def scored(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its log10 probability under the model and under word counts alone.

    The model learns from the documents for which ``training`` is true. Tokens are the words between
    ASCII white space, with A-Z in lower case, and one end. Columns: the id, ``in_training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (from counts
    with one added to each) and ``score``. Null texts count as empty and consist of an end only; a
    null in ``training`` counts as false. Without any training text both scores treat every word as unseen.
    """
    learn_from = docs.where(training)
    texts = learn_from.count()
    counted = materialize(word_counts(learn_from, text_col), "word-counts")
    words = _learn_words(counted, texts)
    model = train(materialize(_trigrams(learn_from, words, text_col).repartition("code"), "trigrams"))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((words, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        all_words = np.log10(words.tokens + words.distinct + 1)
        in_unit = np.log10(np.maximum(words.in_unit, 1))
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for part, texts in _parts(batch):
                tokens = Tokens(texts, words)
                count = np.array([words.counts.get(w, 0) if w else words.texts for w in tokens.words], dtype=np.int64)
                held = np.array([not w or w in words.counts for w in tokens.words])
                own_unit = tokens.of_word < WORD_UNITS
                base = np.log10(count + 1.0) - all_words
                inside = np.where(own_unit, 0.0, np.log10(count + 1.0) - in_unit[tokens.of_word])
                contexts, at = np.unique(tokens.contexts, return_inverse=True)
                by_context = model.log10_probabilities(contexts)[at, tokens.units]
                begins = np.cumsum(tokens.sizes) - tokens.sizes
                sums = [
                    np.add.reduceat(x, begins)
                    for x in (base[tokens.index], by_context + inside[tokens.index], (count > 0)[tokens.index].astype(np.int64))
                ]
                rare = np.flatnonzero(~held[tokens.index])
                text = np.repeat(np.arange(len(texts)), tokens.sizes)[rare]
                pairs, n = np.unique(text * len(tokens.words) + tokens.index[rare], return_counts=True)
                own, none = rows[part], len(pairs)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.append(own, own[pairs // len(tokens.words)])),
                        pa.array([None] * len(own) + [tokens.words[i] for i in pairs % len(tokens.words)], pa.binary()),
                        pa.array(np.append(tokens.sizes, n)),
                        pa.array(np.append(sums[2], np.zeros(none, np.int64))),
                        pa.array(np.append(sums[0], np.zeros(none))),
                        pa.array(np.append(sums[1], np.zeros(none))),
                        *(pa.concat_arrays([c.slice(part.start, len(own)), pa.nulls(none, c.type)]) for c in (batch.column("_id"), batch.column("in_training"))),
                    ],
                    ["row", "word", "n", "known", "base", "score", "_id", "in_training"],
                )

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("_id"), F.coalesce(training, F.lit(False)).alias("in_training"), F.col(text_col).alias("text")
    )
    kind = docs.select(F.col(id_col).alias("_id")).schema["_id"].dataType.simpleString()
    found = materialize(
        texts.mapInArrow(score, f"row long, word binary, n long, known long, base double, score double, _id {kind}, in_training boolean"), "scores"
    )
    # The words that tasks do not hold were scored as unseen; their counts are added here.
    rare = found.where("word IS NOT NULL").select("row", F.col("word").cast("string").alias("word"), F.col("n").alias("times"))
    extra = (
        rare.join(counted, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_more"))
    )
    more = F.coalesce("_more", F.lit(0.0))
    return (
        found.where("word IS NULL")
        .join(extra, "row", "left")
        .select(
            F.col("_id").alias(id_col),
            "in_training",
            F.col("n").alias("n_tokens"),
            (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            F.lit(words.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + more).alias("base_score"),
            (F.col("score") + more).alias("score"),
        )
    )
