"""Extraction by a stream in which metadata may arrive after the samples that it labels.

Samples and metadata are two streams. A sample waits for the metadata of its signal, and metadata for
samples, until the watermark says that no partner can still come; then its state is dropped. So the state
covers the time span that is open and not the whole history. It is kept in RocksDB, on disk, and only
samples of registered subjects enter it.

``streaming.backfill_stream`` waits for late registrations too, which means that it keeps every sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monitrail.functions.timefn import grid_index, shift_days
from monitrail.operators.signals import SignalKind, grid_band_defs
from monitrail.plans.extraction import Extraction, sample_schema
from monitrail.schemas import SCHEMAS
from monitrail.streaming.extract_stream import distinct_samples

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def labelled_in_time(samples: DataFrame, defs: DataFrame, kind: SignalKind, window_hours: int, slack_hours: int, lateness: str) -> DataFrame:
    """Two streams joined as ``operators.signals.label_grid`` does, with state that expires.

    Rows that come more than ``lateness`` behind the newest ones seen are left out. Metadata in a sample's
    band is at most a window and the slack away from it, which bounds how long either waits.
    """
    apart = F.make_dt_interval(F.lit(0), F.lit(window_hours + slack_hours))
    versions = grid_band_defs(defs.withWatermark("ts", lateness), window_hours, slack_hours, kind.def_fields)
    placed = samples.withColumn("window_idx", grid_index("ts", window_hours))
    near = (versions["def_ts"] >= placed["ts"] - apart) & (versions["def_ts"] <= placed["ts"] + apart)
    same = (placed[kind.signal_col] == versions["id"]) & (placed["window_idx"] == versions["window_idx"])
    return placed.join(versions, same & near).drop(versions["window_idx"])


def start_late_labels(
    run: Extraction, kind: SignalKind, sources: dict[str, str], root: str, lateness: str = "7 days", files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream over all files now under ``sources``; it writes under ``root`` and goes on from where it ended.

    ``sources`` has a path or pattern for the kind's sample and metadata tables. Subjects are those of the
    registry; samples before their lifetime id was first seen are left out, and exact repeats count once.
    """
    spark, p = run.tables.spark, run.params

    def stream(name: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(sources[name])

    subjects = run.registered_subjects().join(run.first_seen().select("id_key", "first_ts"), "id_key").drop("id_key")
    mine = stream(kind.samples, sample_schema(kind)).withWatermark("ts", lateness).join(subjects, "patient_id").where("ts >= first_ts").drop("first_ts")
    labelled = labelled_in_time(distinct_samples(mine, kind), stream(kind.defs, SCHEMAS[kind.defs]), kind, p.window_hours, p.slack_hours, lateness)
    rows = labelled.withColumn("_ts", shift_days("ts", "day_offset")).select(
        "subject_no", F.col("_ts").alias("ts"), "sequence_number", *kind.payload, "id", *kind.def_fields, "bed_label", "clinical_unit"
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return (
            rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
            .option("checkpointLocation", f"{root}/checkpoint").start(f"{root}/rows")
        )
    finally:
        spark.conf.set(STATE_STORE, before)


def late_labels(run: Extraction, kind: SignalKind, sources: dict[str, str], root: str, **options) -> DataFrame:
    """Run the stream to the end of the files now there and return every row delivered under ``root`` so far."""
    start_late_labels(run, kind, sources, root, **options).awaitTermination()
    return run.tables.spark.read.parquet(f"{root}/rows")
