"""Reading pages back, and streams whose samples come before their subject or metadata."""

from __future__ import annotations

import os
from glob import glob

from monitrail.config import DEFAULT
from monitrail.plans.extraction import Extraction
from monitrail.secrets import Secret
from monitrail.sources.pages import import_pages
from monitrail.sources.tables import load_tables
from monitrail.streaming.backfill_stream import backfill


def test_pages_with_other_column_orders_and_broken_lines(spark, tmp_out):
    # Made-up pages.
    one = '"Id";"Timestamp";"Label"\r\n"7";"2026-01-01 02:00:00.500 +02:00";"a "\r\n"x";"";"b"\r\n"8";"";""\r\n"9";"1"\r\n'
    files = [("subj3/p_export_LF_1.csv", one), ("subj3/p_export_LF_2.csv", one), ("subj4/p_export_HF_1.csv", ""), ("subj3/p.log", one)]
    df = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in files], "rel_path string, content binary")
    got = import_pages(df, tmp_out).selectExpr("subject_no", "extract", "unix_millis(ts)", "id", "label", "value").collect()
    assert sorted(map(tuple, got), key=lambda r: r[3]) == [(3, "numeric", 1767225600500, 7, "a ", None), (3, "numeric", None, 8, None, None)]
    left_out = spark.read.parquet(f"{tmp_out}/quarantine").collect()
    assert sorted(r["line"] for r in left_out) == ['"9";"1"'] * 2 + ['"x";"";"b"'] * 2


def test_samples_wait_for_their_subject_and_metadata(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root)
    run = Extraction(t, Secret(spark, b"made-up test secret"), DEFAULT)
    whole = {n: f"{root}/{n}.parque[t]" for n in ("numeric_value", "numeric_def", "registry")}
    want = sorted(map(str, backfill(run, whole, f"{tmp_out}/at-once").collect()))
    late = {n: f"{tmp_out}/in/{n}" for n in whole}
    # All samples first, then the metadata, then the subjects in two parts; a restart in between each.
    arrivals = [
        ("numeric_value", t.numeric_value), ("numeric_def", t.numeric_def),
        ("registry", t.registry.where("subject_no % 2 = 0")), ("registry", t.registry.where("subject_no % 2 = 1")),
    ]
    for name in late:
        getattr(t, name).limit(0).write.parquet(late[name])
    sizes = []
    for name, rows in arrivals:
        rows.write.mode("append").parquet(late[name])
        sizes.append(backfill(run, late, f"{tmp_out}/stream").count())
    assert sizes[:2] == [0, 0] and 0 < sizes[2] < sizes[3]
    # A sample that arrives again is not delivered again.
    t.numeric_value.limit(500).write.mode("append").parquet(late["numeric_value"])
    assert sorted(map(str, backfill(run, late, f"{tmp_out}/stream").collect())) == want
    # What waits is kept as tables and not in a state store, which the executors would hold in memory.
    assert not glob(f"{tmp_out}/stream/**/state", recursive=True)
