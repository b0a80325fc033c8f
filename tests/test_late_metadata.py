"""Streams over empty tables, and metadata that arrives after its samples."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from monitrail.config import DEFAULT
from monitrail.operators.signals import NUMERIC, WAVE
from monitrail.plans.extraction import Extraction, sample_schema
from monitrail.schemas import NUMERIC_DEF, NUMERIC_VALUE
from monitrail.secrets import Secret
from monitrail.streaming.extract_stream import StreamExtraction, run_until_caught_up
from monitrail.streaming.late_labels import start_late_labels
from tables import make_tables


def test_late_metadata_labels_its_samples_and_state_expires(spark, tmp_out):
    # Made-up readings of one patient over 40 days; each day's metadata arrives two files after its samples.
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    tables = make_tables(
        spark, registry=[(1, "a1", "A1", 11000)], patient_list=[("P", "A1")], patient_state=[("P", start, 1, "NEO-A", "1")],
        patient_attribute=[("P", start, "LifetimeID", "A1")],
    )
    for day in range(42):
        samples = [("P", day, start + timedelta(days=day, minutes=m), 100 * day + m, float(m)) for m in range(50)] if day < 40 else []
        defs = [(day - 2, start + timedelta(days=day - 2), *[None] * (len(NUMERIC_DEF) - 2))] if day > 1 else []
        for name, rows, schema in (("numeric_value", samples, NUMERIC_VALUE), ("numeric_def", defs, NUMERIC_DEF)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_out}/{name}/{day:02}.parquet")
            for file in os.listdir(f"{tmp_out}/{name}/{day:02}.parquet"):
                os.utime(f"{tmp_out}/{name}/{day:02}.parquet/{file}", (1_700_000_000 + day, 1_700_000_000 + day))
    sources = {name: f"{tmp_out}/{name}/*" for name in ("numeric_value", "numeric_def")}
    run = Extraction(tables, Secret(spark, b"made-up test secret"), DEFAULT)
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        query = start_late_labels(run, NUMERIC, sources, f"{tmp_out}/out", lateness="3 days", files_per_batch=4)
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert spark.read.parquet(f"{tmp_out}/out/rows").count() == 40 * 50
    join = [p["stateOperators"] for p in query.recentProgress if p["stateOperators"]][-1]
    assert len(query.recentProgress) > 8 and sum(o["numRowsTotal"] for o in join) < 40 * 50


@pytest.mark.parametrize("kind", [NUMERIC, WAVE])
def test_streams_over_empty_tables(spark, tmp_out, kind):
    spark.createDataFrame([], sample_schema(kind)).write.parquet(f"{tmp_out}/in/samples.parquet")
    stream = StreamExtraction(make_tables(spark), kind, f"{tmp_out}/out", Secret(spark, b"made-up test secret"))
    rows = run_until_caught_up(stream, f"{tmp_out}/in/samples.parque[t]")
    assert rows.isEmpty() and {"subject_no", "ts", "label", "bed_label", *kind.payload} <= set(rows.columns)
