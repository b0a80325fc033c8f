"""Limit episodes against a loop over the readings of each signal."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from monitrail import session
from monitrail.operators import research

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_episodes_of_a_long_recording(spark, monkeypatch):
    # Made-up readings of 40 days: long stretches out of limits, gaps, and single readings.
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    draw = random.Random(5)
    samples, want = [], []
    for signal in (1, 2):
        hour, value, run = 0, 50.0, None
        while hour < 40 * 24:
            value = draw.choice([5.0, 50.0, 95.0]) if draw.random() < 0.04 else value
            samples.append(("p", signal, START + timedelta(hours=hour), value))
            kind = {5.0: "low", 95.0: "high"}.get(value)
            if run and run[1] == kind and hour - run[3] <= 4:
                run[3:] = [hour, run[4] + 1]
            else:
                want += [run] if run else []
                run = [signal, kind, hour, hour, 1] if kind else None
            hour += 5 if draw.random() < 0.005 else 1
        want += [run] if run else []
    assert max(end - start for _, _, start, end, _ in want) > 0
    defs = spark.createDataFrame([(i, START, 10.0, 90.0) for i in (1, 2)], "id long, ts timestamp, lower_limit double, upper_limit double")
    readings = spark.createDataFrame(samples, "patient_id string, numeric_id long, ts timestamp, value double")
    got = research.limit_episodes(readings, defs, spark.createDataFrame([("p", 7, 10)], "patient_id string, subject_no long, day_offset int"))
    tasks = max(spark.sparkContext.defaultParallelism, len(samples) // 100 + 1)
    # More readings are dealt to more tasks.
    assert "stretch#" in got._jdf.queryExecution().toString() and f", {tasks}), REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    hours = [(start + timedelta(days=10), end + timedelta(days=10)) for start, end in ((START + timedelta(hours=r[2]), START + timedelta(hours=r[3])) for r in want)]
    expected = [(7, r[0], r[1], int(a.timestamp()), int(b.timestamp()), r[4], 5.0 if r[1] == "low" else 95.0) for r, (a, b) in zip(want, hours)]
    rows = got.selectExpr("subject_no", "numeric_id", "kind", "unix_seconds(start_ts)", "unix_seconds(end_ts)", "instants", "extreme").collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
