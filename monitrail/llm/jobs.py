"""The corpus operators as jobs over a snapshot folder, each returning one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monitrail.llm import language_id, language_model, mixing, phrases
from monitrail.llm.exact_dedup import exact_duplicates
from monitrail.llm.lexical_search import ranked_documents
from monitrail.llm.line_dedup import repeated_lines
from monitrail.llm.page_text import main_text
from monitrail.llm.repeated_text import without_repeats
from monitrail.llm.segmentations import sampled_segmentations
from monitrail.llm.shards import write_shards
from monitrail.llm.simhash import simhash_groups
from monitrail.llm.vector_dedup import vector_groups
from monitrail.session import scratch_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sampled_segmentations(_table(spark, root, "documents"), piece_model())


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text."""
    return exact_duplicates(_table(spark, root, "documents"))


def fuzzy_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of all documents stay."""
    return repeated_lines(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    return mixing.fair_mix(_table(spark, root, "documents")).drop("source", "times")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = language_model.scored(_table(spark, root, "documents"), ~held_out)
    return found.withColumn("in_training", ~F.col("in_training")).withColumnRenamed("in_training", "held_out")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one in five is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.predicted(F.col("text"), language_id.learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.93 or more under one label."""
    return vector_groups(_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document once passages of earlier ones are removed."""
    found = without_repeats(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    groups = simhash_groups(_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands in eight shards of equal numbers of documents, written in random order."""
    written = write_shards(_table(spark, root, "documents"), scratch_dir(spark, "shards"))
    data = F.coalesce("doc.text", F.lit("")).cast("binary")
    return written.select(
        "doc.doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
