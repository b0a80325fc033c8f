"""Extraction while patients are still being registered and metadata still arrives.

Samples, metadata and the registry are read as one stream. Each micro-batch keeps what it brought as
tables and delivers the rows that it completes: those of which the sample, its metadata or its subject
is new and the rest has arrived by then, whichever comes last.

Any patient may be registered later, so every sample is kept. It is kept on storage and joined there,
so memory doesn't grow with the history. Spark's checkpoint records which files each batch read. A batch
that is run again replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.functions.timefn import MICROS_PER_HOUR, shift_days
from monitrail.operators.signals import NUMERIC, label_grid
from monitrail.plans.extraction import Extraction
from monitrail.schemas import SCHEMAS
from monitrail.session import dealt
from monitrail.streaming.extract_stream import distinct_samples

ROW = (
    "subject_no long, ts timestamp, sequence_number long, value double, id long, label string, sub_label string, "
    "unit_label string, bed_label string, clinical_unit string"
)
ARRIVING = ("numeric_value", "numeric_def", "registry")
BATCH = T.StructField("batch_id", T.LongType())


def _near(samples: DataFrame, rows: DataFrame, hours: int = 0) -> DataFrame:
    """The samples in the time range of ``rows``, widened by ``hours``; literal bounds let the scan skip files."""
    first, last = rows.select(F.unix_micros("ts").alias("t")).agg(F.min("t"), F.max("t")).first()
    if first is None:
        return samples.limit(0)
    apart = hours * MICROS_PER_HOUR
    return samples.where(F.col("ts").between(F.timestamp_micros(F.lit(first - apart)), F.timestamp_micros(F.lit(last + apart))))


def _not_in(samples: DataFrame, earlier: DataFrame) -> DataFrame:
    """The samples that differ from all ``earlier`` ones, the reading compared by its text."""
    same = [samples[c].eqNullSafe(earlier[c]) for c in samples.columns if c != "value"]
    return samples.join(earlier, [*same, samples["value"].cast("string").eqNullSafe(earlier["value"].cast("string"))], "left_anti")


def backfill(run: Extraction, sources: dict[str, str], root: str, files_per_batch: int | None = None) -> DataFrame:
    """Read all files now under ``sources`` and return every row delivered under ``root`` so far.

    ``sources`` has a path or pattern for ``numeric_value``, ``numeric_def`` and ``registry``. The
    cohort tables are read whole from ``run``. Calling it again with the same ``root`` goes on from
    where it ended. Samples before the subject's lifetime id was first seen are left out.
    """
    spark, p = run.tables.spark, run.params
    columns = [c.split()[0] for c in ROW.split(", ")]

    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        rows = reader.parquet(sources[name])
        return rows.select(*(F.struct(*rows.columns).alias(n) if n == name else F.lit(None).cast(SCHEMAS[n]).alias(n) for n in ARRIVING))

    def arrived(name: str) -> DataFrame:
        return spark.read.schema(T.StructType([*SCHEMAS[name].fields, BATCH])).parquet(f"{root}/arrived/{name}")

    people = run.admission_per_id().select("id_key", "patient_id", "bed_label", "clinical_unit").join(run.first_seen().select("id_key", "first_ts"), "id_key")

    def complete(samples: DataFrame, defs: DataFrame, registry: DataFrame) -> DataFrame:
        subjects = registry.select("subject_no", "id_key", "day_offset").join(people, "id_key").drop("id_key")
        mine = samples.join(subjects, "patient_id").where("ts >= first_ts")
        labelled = label_grid(mine, defs, NUMERIC, p.window_hours, p.slack_hours)
        return labelled.withColumn("ts", shift_days("ts", "day_offset")).select(*columns)

    def deliver(batch: DataFrame, number: int) -> None:
        new, old = {}, {}
        for name in ARRIVING:
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            if number:
                old[name] = arrived(name).where(F.col("batch_id") < number).drop("batch_id")
            if name == "numeric_value":
                rows = distinct_samples(dealt(rows, rows.count(), "numeric_id", "ts"), NUMERIC)
                rows = _not_in(rows, _near(old[name], rows)) if number else rows
            rows.write.mode("overwrite").parquet(f"{root}/arrived/{name}/batch_id={number}")
            new[name] = arrived(name).where(F.col("batch_id") == number).drop("batch_id")
        samples, defs, registry = (new[name] for name in ARRIVING)
        if number:
            old_samples, old_defs, old_registry = (old[name] for name in ARRIVING)
            subjects = registry.unionByName(old_registry)
            rows = complete(samples, defs.unionByName(old_defs), subjects)
            rows = rows.unionByName(complete(_near(old_samples, defs, p.window_hours + p.slack_hours), defs, subjects))
            rows = rows.unionByName(complete(old_samples, old_defs, registry))
        else:
            rows = complete(samples, defs, registry)
        rows.write.mode("overwrite").parquet(f"{root}/delivered/batch_id={number}")

    arrivals = stream(ARRIVING[0])
    for name in ARRIVING[1:]:
        arrivals = arrivals.unionByName(stream(name))
    query = arrivals.writeStream.foreachBatch(deliver).trigger(availableNow=True).option("checkpointLocation", f"{root}/progress").start()
    query.awaitTermination()
    return spark.read.schema(ROW).parquet(f"{root}/delivered").select(*columns)
