"""Mix the documents of many sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, repeated as often as a source may be repeated. A
document's virtual finish time is the number of its source's words up to and including it, divided
by the source's target. Sorting all documents by that time interleaves the sources in the target
proportions at every point, so the mix is the sorted list cut off at the total budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monitrail.llm.running import with_total_before
from monitrail.session import materialize

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give ``sources`` (one row per ``source``) the weights in turn, by code point, null last."""
    ranked = with_total_before(sources.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "rank")
    turn = F.pmod("rank", F.lit(len(weights)))
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).drop("_one")


def source_targets(sources: DataFrame, budget: float, max_repeats: float = 2.0) -> DataFrame:
    """``sources`` with ``target``: the share of ``budget`` by ``weight``, in words.

    No target exceeds ``max_repeats`` times the source's own size; what a full source cannot take
    is shared among the others by weight until none is above its limit. Only sums over all sources
    reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight or (budget - taken) / weight <= level * (1 + 1e-12):
            break
        level = (budget - taken) / weight
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def fair_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per document: how many of its words the mix takes.

    Columns: the id, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``times`` (how often the mix takes the document) and ``taken`` (its words in the mix). The
    shuffle depends on ``seed`` and the ids only, so reruns agree. Null sources form one source,
    empty texts have no words and are taken without counting, and repeated rows are documents of
    their own.
    """
    sized = docs.select(
        F.col(id_col).alias("_id"), "source", word_count("text").alias("size"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("_turn")
    )
    queues = materialize(
        with_total_before(
            sized, [F.col("source").asc_nulls_last(), F.col("_turn"), F.col("_id"), F.col("size")], "size", "_before"
        ).withColumn("_row", F.monotonically_increasing_id()),
        "queues",
    )
    totals = queues.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_before").alias("_start"))
    sources = materialize(rotating_weights(totals, weights), "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = materialize(source_targets(sources, budget, max_repeats), "targets")

    same = queues["source"].eqNullSafe(sources["source"])
    placed = queues.join(sources, same).drop(sources["source"])
    copies = F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1))

    def finish(copy: Column) -> Column:
        """Sort key of one copy of a document: its virtual finish time, then a fixed order."""
        words = copy * F.col("source_size") + F.col("_before") - F.col("_start") + F.col("size")
        time = F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0))
        return F.struct(time.alias("time"), F.col("_row").alias("row"), copy.cast("int").alias("copy"))

    queued = placed.select("size", F.explode(F.transform(copies, finish)).alias("finish"))
    in_line = with_total_before(queued, [F.col("finish")], "size", "_ahead")
    last = in_line.where(F.col("_ahead") + F.col("size") <= F.lit(budget)).agg(F.max("finish")).first()[0]
    if last is None:
        times = F.lit(0)
    else:
        cut = F.struct(F.lit(last["time"]).alias("time"), F.lit(last["row"]).alias("row"), F.lit(last["copy"]).alias("copy"))
        times = F.size(F.filter(F.transform(copies, finish), lambda f: f <= cut))
    return placed.withColumn("times", times).select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Rows that repeat an id all follow the copy taken most often.
    """
    times = materialize(
        fair_mix(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("_id")).agg(F.max("times").alias("_times")).where("_times > 0"),
        "taken",
    )
    # Most documents take part, so the texts are shuffled by id at every size of corpus.
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_key"))
    mixed = whole.join(times.hint("merge"), F.col("_key").eqNullSafe(F.col("_id")))
    return mixed.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*")
