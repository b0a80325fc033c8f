"""Continuous extraction with Structured Streaming.

The sample table is read as a file stream; every micro-batch runs the batch operators of an
incremental pass on the new rows only (``foreachBatch``). Restart safety:

* Spark's checkpoint records which files each batch read, so a restarted query resumes at the
  first unfinished batch and replays it with the same files.
* Every output is keyed by batch id and written with dynamic partition overwrite, so a replayed
  batch replaces its own output instead of adding to it.
* The cursor and registry that decide which rows are new are the ones of the stream's first
  start (saved in the state folder), so a late row that is after the stored cursor is delivered
  whichever batch it arrives in.
* Exact repeated input rows are delivered once: each batch drops rows whose identity (a SHA-256
  of all sample columns) was seen in an earlier batch. The seen-identity table has one folder
  per batch with rows sorted by sample day, so a batch reads only row groups of the days it
  touches.
* A patient who joins the cohort later gets the samples of earlier batches with the first batch
  after joining: the rows of every batch are kept, and the subjects served so far are state.
* After each batch a new cursor version (max of the previous one and the batch's rows) and the
  registry rows of newly enrolled subjects are written as state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.config import DEFAULT, Params
from monitrail.functions.timefn import utc_day
from monitrail.operators.signals import SignalKind
from monitrail.plans.extraction import Extraction, advance_cursors, sample_schema
from monitrail.schemas import CURSORS, REGISTRY
from monitrail.secrets import Secret
from monitrail.session import materialize
from monitrail.sources.state import StateStore
from monitrail.sources.tables import Tables

SERVED = T.StructType([T.StructField("subject_no", T.LongType()), T.StructField("patient_id", T.StringType())])
SEEN_SCHEMA = T.StructType(
    [T.StructField("_ident", T.StringType()), T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
)

# Upper time bound of a stream pass: every arrived row counts as pending.
OPEN_END = datetime(9999, 1, 1)


def distinct_samples(df: DataFrame, kind: SignalKind) -> DataFrame:
    """Exact repeats removed: rows equal in every column, the reading compared by its text.

    Numeric readings are compared as text so that ``-0.0`` and ``0.0`` stay distinct rows, as
    they are for the identity hash; waveform blocks are compared byte for byte.
    """
    payload = kind.payload[0]
    key = "_payload_key"
    pk = F.col(payload).cast("string") if kind.is_numeric else F.col(payload)
    others = [c for c in df.columns if c != payload]
    return df.withColumn(key, pk).dropDuplicates([*others, key]).drop(key)


def sample_identity(df: DataFrame, kind: SignalKind) -> DataFrame:
    """Add ``_ident``: SHA-256 over every column of a sample row (NULLs distinguished)."""
    payload = kind.payload[0]
    ptext = F.col(payload).cast("string") if kind.is_numeric else F.sha2(F.col(payload), 256)
    parts = [
        F.col("patient_id"),
        F.col(kind.signal_col).cast("string"),
        F.unix_micros("ts").cast("string"),
        F.col("sequence_number").cast("string"),
        F.when(F.col(payload).isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("v"), ptext)),
    ]
    cols = [F.coalesce(p, F.lit("\u0000")) for p in parts]
    return df.withColumn("_ident", F.sha2(F.concat_ws("\u0001", *cols), 256))


@dataclass
class StreamExtraction:
    """A continuous extraction of one signal kind writing under ``root``."""

    tables: Tables
    kind: SignalKind
    root: str
    secret: Secret
    params: Params = DEFAULT

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def state(self) -> StateStore:
        return StateStore(self.spark, f"{self.root}/state")

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def seen_path(self) -> str:
        return f"{self.root}/state/seen"

    def _base(self, name: str, schema, table: DataFrame) -> DataFrame:
        """State of the first start (saved once), so every batch and restart uses the same."""
        if self.state.latest_version(f"base_{name}", schema) is None:
            self.state.write_version(f"base_{name}", table.select(*schema.fieldNames()), 0)
        return self.state.snapshot(f"base_{name}", schema)

    def base_cursors(self) -> DataFrame:
        return self._base("cursors", CURSORS, self.tables.cursors)

    def registry(self, upto_batch: int) -> DataFrame:
        base = self._base("registry", REGISTRY, self.tables.registry)
        added = self.state.appended("registry", REGISTRY, upto=upto_batch)
        return base.unionByName(added).dropDuplicates(["subject_no"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Extract one micro-batch; safe to run again for the same ``batch_id``."""
        spark = self.spark
        # Repeats are dropped on the columns first, so the hash runs after the shuffle, in parallel.
        ident = sample_identity(distinct_samples(batch, self.kind), self.kind).withColumn("_day", utc_day("ts"))
        # Stage the batch's distinct rows so later steps read a table, not the stream's lineage.
        stage = f"{self.root}/state/batches/batch_id={batch_id}"
        ident.write.mode("overwrite").parquet(stage)
        staged = spark.read.schema(ident.schema).parquet(stage)
        bounds = staged.agg(F.min("_day"), F.max("_day")).first()
        if bounds[0] is None:
            return
        fresh = staged
        seen = self._read_or_none(self.seen_path, SEEN_SCHEMA)
        if seen is not None:
            earlier = seen.where(
                (F.col("batch_id") < F.lit(batch_id)) & F.col("day").between(F.lit(bounds[0]), F.lit(bounds[1]))
            )
            fresh = staged.join(earlier.select("_ident"), "_ident", "left_anti")

        old_registry = self.registry(batch_id - 1)
        tables = self.tables.with_(cursors=self.base_cursors(), registry=old_registry)
        run = Extraction(tables, self.secret, self.params, old_registry)
        new_rows, registry = run.registry_update()
        self.state.write_version("registry", new_rows, batch_id)
        registry = old_registry.unionByName(self.state.appended("registry", REGISTRY, upto=batch_id)).dropDuplicates(
            ["subject_no"]
        )
        subjects = run.subjects(registry)
        served = self.state.appended("served", SERVED, upto=batch_id - 1)
        joined = materialize(subjects.select(*SERVED.fieldNames()).join(served, SERVED.fieldNames(), "left_anti"), "joined-subjects")
        samples = fresh.drop("_ident", "_day").unionByName(self._earlier_samples(joined, ident.schema, batch_id))
        rows = run.increment_rows(self.kind, subjects, as_of=OPEN_END, samples=samples)
        out = rows.drop("page_no", "position", "window_idx").withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.rows_path)
        )
        # One folder per batch, rows sorted by day: a later batch's day filter skips row groups by
        # their statistics, without a folder (and a small file per task) for every day.
        (
            staged.select("_ident", F.col("_day").alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
            .sortWithinPartitions("day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.seen_path)
        )
        self.state.write_version("served", joined, batch_id)
        written = spark.read.schema(out.schema).parquet(self.rows_path)
        written = written.where(F.col("batch_id") == F.lit(batch_id))
        prev = self.state.snapshot("cursors", CURSORS) if self.state.latest_version("cursors", CURSORS) is not None else self.base_cursors()
        self.state.write_version("cursors", advance_cursors(prev, {self.kind.extract: written}), batch_id)

    def _earlier_samples(self, joined: DataFrame, schema: T.StructType, batch_id: int) -> DataFrame:
        """The different samples that earlier batches brought for patients who have now joined."""
        kept = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{self.root}/state/batches")
        earlier = kept.where(F.col("batch_id") < F.lit(batch_id)).join(joined.select("patient_id").distinct(), "patient_id", "left_semi")
        return earlier.dropDuplicates(["_ident"]).drop("_ident", "_day", "batch_id")

    def start(self, source: str, trigger: dict | None = None, max_files_per_trigger: int | None = None, glob: str | None = None):
        """Start the stream over the sample files under ``source``; returns the query handle.

        ``source`` may be a pattern, which then names files or folders of files.
        """
        reader = self.spark.readStream.schema(sample_schema(self.kind))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        stream = reader.parquet(source)
        return (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _read_or_none(self, path: str, schema=None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException:
            return None

    def output(self) -> DataFrame:
        """All delivered rows so far, without the batch id; an empty table before the first batch."""
        df = self._read_or_none(self.rows_path)
        if df is None:
            none = self.spark.createDataFrame([], sample_schema(self.kind))
            rows = Extraction(self.tables, self.secret, self.params).increment_rows(self.kind, samples=none)
            return rows.drop("page_no", "position", "window_idx")
        return df.drop("batch_id")


def run_until_caught_up(extraction: StreamExtraction, source: str, **kw) -> DataFrame:
    """Process every file now under ``source`` (``availableNow``) and return the output rows."""
    q = extraction.start(source, trigger={"availableNow": True}, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return extraction.output()
