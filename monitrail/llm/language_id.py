"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of a language by rank. A document gets the same list of
its own text; its distance to a language is the sum of the places by which its n-grams are out of
place there, with the full length of the list for those that the language lacks. The nearest
language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_N = 3
PROFILE_SIZE = 300
# Texts that a profile is learned from, for each language.
SAMPLE_TEXTS = 2000
# Texts in a learned language score 0.4 or more, even short ones; those in an unlearned script score 0.
LEAST_SCORE = 0.2


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of a text; empty if it has no letter.

    Case is ignored, and each run of other characters than letters counts as one word border. A
    code holds 21 bits for each character, so different n-grams never share one.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.where(letter, points, 0)
    padded = np.concatenate([[0], points[letter | np.append(False, letter[:-1])], [0]])
    codes = [padded[padded > 0]]
    for n in range(2, MAX_N + 1):
        code = padded[: 1 - n]
        for i in range(1, n):
            code = code << 21 | padded[i : len(padded) - n + 1 + i]
        codes.append(code)
    return np.unique(np.concatenate(codes), return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order of rank; ties go by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS, size: int = PROFILE_SIZE
) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs``, from about ``sample_texts`` of its texts.

    The sample is chosen by a hash of the text. Rows without a language are left out. What reaches
    the driver is one list of ``size`` n-grams per language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    share = labelled.groupBy("lang").agg((F.lit(float(sample_texts)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(F.broadcast(share), "lang").where(place < F.col("_share")).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                codes, counts = ngrams("\n".join(t for t in texts if t))
                yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    counted = sample.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").toPandas()
    return {lang: part["code"].to_numpy() for lang, part in rows.groupby("lang")}


class Identifier:
    """Finds the nearest of some language profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(profiles)
        self.sorted = [(np.sort(profiles[x]), np.argsort(profiles[x])) for x in self.langs]

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 (no n-gram in common) to 1 (the same ranks)."""
        own = ranked(*ngrams(text), self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        places = np.arange(len(own))
        distances = []
        for codes, ranks in self.sorted:
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            distances.append(np.where(codes[at] == own, np.minimum(np.abs(ranks[at] - places), self.size), self.size).sum())
        best = int(np.argmin(distances))
        return self.langs[best], 1.0 - float(distances[best]) / (self.size * len(own))


def predicted(text: str | Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    A text that is null or has no letter gets ``und`` and score 0. Ties between languages go to
    the first by name.
    """
    identify = Identifier(profiles, size)

    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t) for t in texts], columns=["lang", "score"])

    # Declared as not deterministic, so that Spark doesn't evaluate it again for each filter on its result. A second
    # evaluation would also hold a second Python worker on every core.
    return F.pandas_udf(of, "lang string, score double").asNondeterministic()(text)


def identified_documents(docs: DataFrame, min_score: float = LEAST_SCORE, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents whose text is in a learned language, with that language as ``lang``.

    Profiles are learned from the documents themselves. Texts without a letter are rejected, and
    those that score less than ``min_score`` with every learned language.
    """
    found = docs.select(F.struct(*docs.columns).alias("doc"), predicted(text_col, learn_profiles(docs, text_col, lang_col)).alias("found"))
    known = found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score))
    return known.select(*(F.col("found.lang").alias(c) if c == lang_col else F.col("doc")[c].alias(c) for c in docs.columns))
