"""Continuous extraction: the stream's final rows equal one batch pass over the whole table.

The sample table is landed in three files: newer rows first, then older (late) rows, then exact
repeats of earlier rows. The stream must deliver what one incremental pass over the distinct
rows delivers, also when it is stopped after the first file and restarted from its progress,
and a replayed batch must overwrite its own output.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from monitrail.config import DEFAULT
from monitrail.operators.signals import NUMERIC
from monitrail.plans.extraction import Extraction
from monitrail.secrets import Secret
from monitrail.sources.tables import load_tables
from monitrail.streaming.extract_stream import OPEN_END, StreamExtraction, run_until_caught_up

COLS = ["subject_no", "ts", "sequence_number", "value", "id", "label", "sub_label", "unit_label", "bed_label", "clinical_unit"]
FOLDERS = [f for f in ("sf0.001", "odd") if f == "sf0.001" or os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


def land(samples, landing):
    samples.coalesce(1).write.mode("append").parquet(landing)


def chunks(samples):
    mid = samples.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    newer = samples.where(F.unix_micros("ts") >= mid)
    older = samples.where(F.unix_micros("ts") < mid)
    repeats = samples.where(F.col("sequence_number") % 3 == 0)
    return [newer, older, repeats]


def expected(spark, t, secret):
    distinct = t.numeric_value.dropDuplicates()
    run = Extraction(t.with_(numeric_value=distinct), secret, DEFAULT)
    return run.increment_rows(NUMERIC, as_of=OPEN_END).select(*COLS)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_equals_one_pass_with_late_rows_and_repeats(spark, data_dir, tmp_out, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    secret = Secret(spark, b"made-up test secret")
    landing = os.path.join(tmp_out, "landing")
    for c in chunks(t.numeric_value):
        land(c, landing)
    ext = StreamExtraction(t, NUMERIC, os.path.join(tmp_out, "stream"), secret, DEFAULT)
    got = run_until_caught_up(ext, landing, max_files_per_trigger=1)
    assert got is not None
    assert same_rows(got.select(*COLS), expected(spark, t, secret))


def test_restart_from_saved_progress_loses_and_doubles_nothing(spark, data_dir, tmp_out):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    secret = Secret(spark, b"made-up test secret")
    landing = os.path.join(tmp_out, "landing")
    root = os.path.join(tmp_out, "stream")
    first, *rest = chunks(t.numeric_value)
    land(first, landing)
    run_until_caught_up(StreamExtraction(t, NUMERIC, root, secret, DEFAULT), landing, max_files_per_trigger=1)
    for c in rest:
        land(c, landing)
    restarted = StreamExtraction(t, NUMERIC, root, secret, DEFAULT)
    got = run_until_caught_up(restarted, landing, max_files_per_trigger=1)
    assert same_rows(got.select(*COLS), expected(spark, t, secret))

    # Replaying the last batch overwrites that batch's output instead of adding to it.
    batches = spark.read.parquet(restarted.rows_path).select("batch_id").distinct().collect()
    last = max(r.batch_id for r in batches)
    replay_input = os.path.join(tmp_out, "replay")
    spark.read.parquet(f"{root}/state/batches/batch_id={last}").drop("_ident", "_day").write.parquet(replay_input)
    last_rows = spark.read.parquet(restarted.rows_path).where(F.col("batch_id") == last).count()
    assert last_rows > 0
    before_count = restarted.output().count()
    restarted.process_batch(spark.read.parquet(replay_input), last)
    after = restarted.output().select(*COLS)
    assert spark.read.parquet(restarted.rows_path).where(F.col("batch_id") == last).count() == last_rows
    assert after.count() == before_count
    assert same_rows(after, expected(spark, t, secret))


def test_patients_who_join_later_get_their_earlier_samples(spark, data_dir, tmp_out):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    secret = Secret(spark, b"made-up test secret")
    landing, root = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "stream")
    first, *rest = chunks(t.numeric_value)
    land(first, landing)
    # At first only patients whose id starts with a digit have an identifier.
    few = t.with_(patient_attribute=t.patient_attribute.where("patient_id < 'A'"))
    before = run_until_caught_up(StreamExtraction(few, NUMERIC, root, secret, DEFAULT), landing).count()
    for c in rest:
        land(c, landing)
    got = run_until_caught_up(StreamExtraction(t, NUMERIC, root, secret, DEFAULT), landing, max_files_per_trigger=1)
    want = expected(spark, t, secret)
    assert 0 < before < want.count()
    # Numbers depend on when a patient joined.
    assert same_rows(got.select("sequence_number", "value", "id", "label"), want.select("sequence_number", "value", "id", "label"))
