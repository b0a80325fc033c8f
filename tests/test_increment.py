"""Incremental passes: paging, cursors, resumption, split runs and crash replay (made-up data)."""

from __future__ import annotations

import os
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from monitrail.config import DEFAULT, utc
from monitrail.operators.numbering import number_rows
from monitrail.operators.signals import NUMERIC
from monitrail.plans.extraction import Extraction, advance_cursors, page_names, page_stats
from monitrail.plans.increment import IncrementRun
from monitrail.secrets import Secret
from monitrail.sources.tables import load_tables
from tables import make_tables

T0 = utc(2026, 1, 10)
LID = "2501010000001"


def numeric_def(i, ts, label="HR"):
    return (i, ts, 1, 2, 3, label, None, "bpm", None, None, 40.0, 200.0, None, None, None)


def one_subject_tables(spark, samples, cursors=(), defs=None, registry=((1, LID, LID, 12000),)):
    return make_tables(
        spark,
        patient_attribute=[("P1", T0 - timedelta(days=1), "LifetimeID", LID)],
        patient_state=[("P1", T0 - timedelta(days=1), 1, "NEO-A", "B1")],
        patient_list=[("P1", LID)],
        numeric_value=list(samples),
        numeric_def=defs if defs is not None else [numeric_def(7, T0 - timedelta(days=1)), numeric_def(7, T0 + timedelta(days=20))],
        registry=list(registry),
        cursors=list(cursors),
    )


def pass_rows(spark, tables, page_size=10, **kw):
    run = Extraction(tables, Secret(spark, b"made-up test secret"), DEFAULT.with_(numeric_page_size=page_size))
    return run, run.increment_rows(NUMERIC, **kw)


def test_tied_timestamps_give_distinct_full_pages(spark):
    samples = [("P1", 7, T0 + timedelta(days=20, hours=1), 100 + i, float(i)) for i in range(25)]
    t = one_subject_tables(spark, samples, defs=[numeric_def(7, T0 + timedelta(days=20))])
    _, rows = pass_rows(spark, t)
    stats = sorted((r.page_no, r.rows) for r in page_stats(rows).collect())
    assert stats == [(0, 10), (1, 10), (2, 5)]
    names = [r.file_name for r in page_names(rows, NUMERIC, 10).collect()]
    assert len(set(names)) == 3 and all(n.startswith("subj1/subj1_export_LF_start_") for n in names)
    assert not any("2026-01" in n or "2026-02" in n for n in names)  # shifted by 12000 days


def test_gap_is_crossed_and_late_rows_behind_cursor_are_not_read(spark):
    cursor_ts = T0 + timedelta(days=1)
    samples = [
        ("P1", 7, cursor_ts - timedelta(hours=1), 1, 1.0),  # late row, older than the cursor
        ("P1", 7, cursor_ts, 5, 2.0),  # the cursor's own sample
        ("P1", 7, cursor_ts, 6, 3.0),  # same instant, later sequence number
        ("P1", 7, cursor_ts + timedelta(hours=9), 7, 4.0),  # after a 9 h gap
    ]
    defs = [numeric_def(7, cursor_ts), numeric_def(7, cursor_ts + timedelta(hours=9))]
    t = one_subject_tables(spark, samples, cursors=[(1, "numeric", cursor_ts, 5, 7)], defs=defs)
    _, rows = pass_rows(spark, t)
    assert sorted(r.sequence_number for r in rows.collect()) == [6, 7]


def test_missing_or_empty_cursor_starts_at_first_seen_inclusive(spark):
    first_seen = T0 - timedelta(days=1)
    samples = [("P1", 7, first_seen - timedelta(seconds=1), 1, 1.0), ("P1", 7, first_seen, 2, 2.0)]
    for cursors in ([], [(1, "numeric", None, None, None)]):
        t = one_subject_tables(spark, samples, cursors=cursors)
        _, rows = pass_rows(spark, t)
        assert [r.sequence_number for r in rows.collect()] == [2]


def test_split_runs_equal_one_run(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    secret = Secret(spark, b"made-up test secret")
    key = ["subject_no", "real_ts", "sequence_number", "id", "def_ts", "label", "value"]

    one = Extraction(t, secret, DEFAULT).increment_rows(NUMERIC).select(*key)
    # The cohort is fixed by the run's as_of; only the pass bound moves.
    first = Extraction(t, secret, DEFAULT)
    rows1 = first.increment_rows(NUMERIC, as_of=utc(2026, 2, 15))
    _, registry = first.registry_update()
    cursors = advance_cursors(t.cursors, {"numeric": rows1})
    second = Extraction(t.with_(cursors=cursors), secret, DEFAULT, registry=registry)
    rows2 = second.increment_rows(NUMERIC)
    split = rows1.select(*key).unionByName(rows2.select(*key))
    assert split.exceptAll(one).count() == 0 and one.exceptAll(split).count() == 0


def test_crash_replay_rewrites_the_same_pages(spark, data_dir, tmp_out):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    secret = Secret(spark, b"made-up test secret")

    def listing():
        out = {}
        for dirpath, _, files in os.walk(os.path.join(tmp_out, "delivery")):
            for f in files:
                if f.endswith(".csv"):
                    with open(os.path.join(dirpath, f), "rb") as fh:
                        out[os.path.relpath(dirpath, tmp_out)] = out.get(os.path.relpath(dirpath, tmp_out), b"") + fh.read()
        return out

    IncrementRun(Extraction(t, secret, DEFAULT), tmp_out).extract()
    before = listing()
    IncrementRun(Extraction(t, secret, DEFAULT), tmp_out).extract()
    after = listing()
    assert before and set(before) == set(after)
    assert all(sorted(before[k].split(b"\r\n")) == sorted(after[k].split(b"\r\n")) for k in before)
    assert all(body.startswith(b'"timestamp";"sequence_number";') for body in before.values())
    # Every page is one file whose rows run in time order.
    for body in before.values():
        lines = body.decode("utf-8").split("\r\n")[1:]
        keys = [(f[0], int(f[1].strip('"'))) for f in (line.split(";") for line in lines if line)]
        assert keys == sorted(keys)
    assert any(body.startswith(b'"timestamp";"sequence_number";"value"') for body in before.values())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 3)), min_size=1, max_size=60))
def test_bucketed_numbering_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g int, t int, s int")
    order = [F.col("t"), F.col("s")]
    got = number_rows(df, by=["g"], order=order, bucket=F.floor(F.col("t") / 7)).select("g", "t", "s", "position")
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    # Rows tied in the whole order may swap positions; their multiset of (key, position) pairs still matches.
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
