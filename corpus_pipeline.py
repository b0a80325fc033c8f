"""From raw documents to training samples: one stage after another over a corpus.

Each stage is a function of (spark, docs, root) that works on all documents its predecessor kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monitrail.llm.exact_dedup import drop_exact_duplicates
from monitrail.llm.jobs import piece_model
from monitrail.llm.language_id import identified_documents
from monitrail.llm.mixing import mixed_documents
from monitrail.llm.segmentations import sampled_segmentations
from monitrail.llm.simhash import drop_near_duplicates
from monitrail.session import materialize


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in no learned language; the others get their predicted language."""
    return identified_documents(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mixes the sources to their target weights; a document taken twice is there twice."""
    return mixed_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turns each text into sampled segmentations."""
    return sampled_segmentations(docs, piece_model())


STAGES = [
    ("language identification", in_known_language),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_sources),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of a snapshot folder, each written before the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
