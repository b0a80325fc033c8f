"""Snapshot ingest on made-up rows: each schema rule rejects its row, repeats are kept."""

from __future__ import annotations

from datetime import datetime, timezone

from monitrail.plans.snapshot import ingest_snapshots
from tables import make_tables

T = datetime(2026, 1, 5, 8, tzinfo=timezone.utc)


def test_rules_reject_rows_and_counts_add_up(spark, tmp_out):
    # Made-up rows: one valid state row twice, a missing time, a bad admit state; a sample
    # without sequence number; a metadata version without id.
    t = make_tables(
        spark,
        patient_state=[("P1", T, 1, "NEO-A", "B1"), ("P1", T, 1, "NEO-A", "B1"), ("P2", None, 1, "NEO-A", "B2"), ("P3", T, 5, "NEO-A", "B3")],
        patient_list=[("P1", "2501010000001"), (None, "2501010000002")],
        numeric_value=[("P1", 7, T, 1, 1.0), ("P1", 7, T, None, 2.0)],
        numeric_def=[(7, T, 1, 2, 3, "HR", None, "bpm", None, None, 40.0, 200.0, None, None, None),
                     (None, T, 1, 2, 3, "HR", None, "bpm", None, None, 40.0, 200.0, None, None, None)],
    )
    got = {r.table_name: (r.input_rows, r.accepted_rows, r.rejected_rows) for r in ingest_snapshots(t, tmp_out).collect()}
    assert got["patient_state"] == (4, 2, 2)
    assert got["patient_list"] == (2, 1, 1)
    assert got["numeric_value"] == (2, 1, 1)
    assert got["numeric_def"] == (2, 1, 1)
    assert got["wave_sample"] == (0, 0, 0)
    rules = {r.failed_rule for r in spark.read.parquet(f"{tmp_out}/quarantine/patient_state").collect()}
    assert rules == {"ts is null", "admit_state not in 0, 1, 2"}
