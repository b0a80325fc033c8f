"""Rank all documents for a set of text queries, sharing the work that queries have in common.

A document's score for a query is a sum over the query's terms, so two queries that share terms share a
part of every sum. The terms that occur in the same queries form one set, and the sets that most
queries have in common are joined in pairs, again and again, until no two queries share a pair. That
gives a graph of partial sums. For each block of documents every partial sum is computed once, and a
query adds up the few that make up its terms.

Documents pass through in blocks. A task keeps only the best ones of each query, and the best of
all tasks are ranked in the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.llm.ranking import first_rows
from monitrail.llm.running import with_total_before
from monitrail.session import materialize

# A-Z in lower case, and everything else in ASCII but letters and digits as a space.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Query terms, each query's counted, that are handled in one pass over the documents.
TERMS_AT_ONCE = 20_000
DOCS_AT_ONCE = 500


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(TERMS).split()


class SharedSums:
    """Partial sums that add up to the sum of every query.

    The first ``sets`` sums are over sets of terms (``set_of`` tells a term's), each further one adds the
    two sums in ``pairs``. ``parts`` lists the sums that make up each query.
    """

    def __init__(self, queries: list[set[int]]):
        asked: dict[int, list[int]] = defaultdict(list)
        for query, wanted in enumerate(queries):
            for term in wanted:
                asked[term].append(query)
        alike: dict[tuple[int, ...], int] = {}
        self.set_of = {term: alike.setdefault(tuple(by), len(alike)) for term, by in sorted(asked.items())}
        self.sets, self.pairs = len(alike), []
        used = np.zeros((2 * self.sets + 1, len(queries)), bool)
        for by, number in alike.items():
            used[number, list(by)] = True
        users = self._join_pairs(np.packbits(used, axis=1))
        used = np.unpackbits(users, axis=1, count=len(queries)).astype(bool)
        self.parts = [np.flatnonzero(used[:, query]) for query in range(len(queries))]

    def _join_pairs(self, users: np.ndarray) -> np.ndarray:
        """Join the two sums that most queries use together, until no two queries share a pair.

        ``users`` has the queries that use each sum as bits. ``most`` never falls below the number of queries
        that a sum shares with another, as joining only takes queries away, so it is corrected when its turn comes.
        """
        known = self.sets
        most = np.bitwise_count(users).sum(axis=1, dtype=np.int64)
        while known:
            one = int(most[:known].argmax())
            if most[one] < 2:
                break
            shared = np.bitwise_count(users[:known] & users[one]).sum(axis=1, dtype=np.int64)
            shared[one] = 0
            other = int(shared.argmax())
            if shared[other] < most[one]:
                most[one] = shared[other]
                continue
            if known == len(users):
                users, most = np.concatenate([users, np.zeros_like(users)]), np.concatenate([most, np.zeros_like(most)])
            both = users[one] & users[other]
            users[known], most[known] = both, most[one]
            users[one] &= ~both
            users[other] &= ~both
            self.pairs.append((one, other))
            known += 1
        return users[:known]

    def of(self, docs: int, term: np.ndarray, doc: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The sum of each query for each of ``docs`` documents, from the values of single terms."""
        sums = np.zeros((self.sets + len(self.pairs), docs), np.int64)
        np.add.at(sums, (np.array([self.set_of[t] for t in range(len(self.set_of))], np.int64)[term], doc), value)
        for number, (one, other) in enumerate(self.pairs, self.sets):
            np.add(sums[one], sums[other], out=sums[number])
        return np.array([sums[parts].sum(axis=0) for parts in self.parts])


class Best:
    """The documents with the highest scores of each query, equal scores by id."""

    def __init__(self, queries: int, limit: int):
        self.limit = limit
        self.enough = np.ones(queries, np.int64)
        self.held = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.enough[:, None])
        held = np.concatenate([self.held, [query, scores[query, doc], ids[doc]]], axis=1)
        held = held[:, np.lexsort((held[2], -held[1], held[0]))]
        nth = np.arange(held.shape[1]) - np.searchsorted(held[0], held[0])
        self.held = held[:, nth < self.limit]
        last = held[:, nth == self.limit - 1]
        self.enough[last[0]] = last[1]


def wanted_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct terms of each query: ``query, term`` and ``block``, which numbers the passes."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(text_col, letters, letters.lower())
    found = F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"))
    wanted = materialize(queries.select(F.col(id_col).alias("query"), F.explode(found).alias("term")).distinct(), "query-terms")
    sizes = wanted.groupBy("query").agg(F.count(F.lit(1)).alias("size"))
    blocks = with_total_before(sizes, [F.col("query")], "size", "before").select(
        F.col("query").alias("_query"), F.expr(f"before div {TERMS_AT_ONCE}").alias("block")
    )
    return materialize(wanted.join(blocks, F.col("query").eqNullSafe(F.col("_query"))).drop("_query"), "query-blocks")


def query_term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How often each document has the terms of ``vocabulary``: ``id, n`` (all its terms), ``terms, counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                had = Counter(map(vocabulary.get, words))
                had.pop(None, None)
                sizes.append(len(words))
                found.append(list(had))
                counts.append(list(had.values()))
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>").where("n > 0")


def ranked_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 50, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``limit`` best documents of each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    Scores are whole numbers after the BM25 formula: rare terms, terms that a document repeats and short
    documents count for more. Only scores above 0 are ranked, equal ones by document id. Null texts have no
    terms, documents without an id are left out, repeated ids are documents of their own, and queries that
    share an id are one query. Document ids are whole numbers.
    """
    query_type = queries.schema[query_col].dataType
    schema = T.StructType([T.StructField("query", query_type), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    wanted = wanted_terms(queries, query_col, query_text_col)
    found = [docs.sparkSession.createDataFrame([], schema)]
    for block in range((wanted.agg(F.max("block")).first()[0] or 0) + 1):
        asked: dict = defaultdict(set)
        vocabulary: dict[bytes, int] = {}
        for row in wanted.where(F.col("block") == block).orderBy("query", "term").collect():
            asked[row["query"]].add(vocabulary.setdefault(row["term"].encode(), len(vocabulary)))
        if asked:
            counted = materialize(query_term_counts(texts, vocabulary), "query-term-counts")
            found.append(_best(counted, list(asked), SharedSums(list(asked.values())), limit, schema))
    order = [F.col("score").desc(), F.col("id")]
    ranked = first_rows(reduce(DataFrame.unionByName, found), ["query"], order, limit, F.pmod(F.xxhash64("id"), F.lit(64)))
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _best(counted: DataFrame, queries: list, sums: SharedSums, limit: int, schema: T.StructType) -> DataFrame:
    """The best documents of each task for each query."""
    texts, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(sums.set_of))], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), limit)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                ids, n, found, counts = batch.slice(start, DOCS_AT_ONCE).columns
                doc = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                term, tf = found.flatten().to_numpy(), counts.flatten().to_numpy()
                m = 100 - 50 + 50 * n.to_numpy() * texts // length
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
                best.add(sums.of(len(ids), term, doc, value), ids.to_numpy())
        query, score, ids = best.held
        names = pa.array(queries).take(pa.array(query))
        yield pa.RecordBatch.from_arrays([names, pa.array(ids), pa.array(score)], ["query", "id", "score"])

    return counted.mapInArrow(rank, schema)
