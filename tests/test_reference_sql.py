"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare
from monitrail import jobs
from monitrail.reference_sql import BY_QUERY

# The small scale and, where present, the copy with nulls, repeated rows and repeated keys.
FOLDERS = [f for f in ("sf0.001", "odd") if f == "sf0.001" or os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


def job(name: str):
    return getattr(jobs, "page_stats_report" if name == "page_stats" else name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    ok, msg = compare(job(name)(spark, root), root, BY_QUERY[name])
    assert ok, msg


def test_window_end_sql_and_job_agree_across_daylight_saving(spark):
    # Made-up cursors: before the spring gap, into the gap, before the autumn change and into the
    # repeated hour.
    import duckdb
    from pyspark.sql import functions as F

    from monitrail.config import DEFAULT
    from monitrail.functions.timefn import hours_between, local_window_end
    from monitrail.reference_sql import CURSOR_WINDOW_END

    cases = ["2024-03-30 23:00:00+00", "2024-03-30 21:30:00+00", "2024-10-26 22:00:00+00", "2024-10-26 20:30:00+00"]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = ",".join(f"({i}, 'numeric', TIMESTAMPTZ '{c}')" for i, c in enumerate(cases))
    con.execute(f"CREATE VIEW cursors AS SELECT * FROM (VALUES {rows}) t(subject_no, extract, ts)")
    want = {r[0]: r[4] for r in con.execute(CURSOR_WINDOW_END).fetchall()}

    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "subject_no long, s string").select(
        "subject_no", F.to_timestamp("s", "yyyy-MM-dd HH:mm:ssX").alias("ts")
    )
    end = local_window_end("ts", DEFAULT.window_hours, DEFAULT.tz)
    got = {r.subject_no: r.h for r in df.select("subject_no", hours_between(end, "ts").alias("h")).collect()}
    assert got == want == {0: 3.0, 1: 4.0, 2: 5.0, 3: 4.0}
