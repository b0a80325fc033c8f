"""What jobs write, read back, and the values of the main outputs against reference SQL."""

from __future__ import annotations

import csv
import glob
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare, duckdb_rows
from monitrail import jobs, reference_sql
from monitrail.config import DEFAULT
from monitrail.operators.numbering import number_all
from monitrail.operators.signals import NUMERIC, WAVE
from monitrail.plans.extraction import Extraction, _order_on_real
from monitrail.plans.increment import IncrementRun, finished_pages
from monitrail.schemas import CURSORS, MANIFEST, REGISTRY
from monitrail.secrets import Secret
from monitrail.sources.files import write_extract_pages
from monitrail.sources.splits import even_splits, split_predicates
from monitrail.sources.state import StateStore
from monitrail.sources.tables import load_tables
from monitrail.sources.textfiles import read_id_list


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job, sql", [(jobs.numeric_extract, reference_sql.REGISTERED_NUMERIC_EXTRACT), (jobs.wave_extract, reference_sql.REGISTERED_WAVE_EXTRACT)])
def test_window_exports(spark, root, tmp_out, job, sql):
    rows = job(spark, root, tmp_out)
    registered = load_tables(spark, root).registry.select("subject_no")
    ok, message = compare(rows.join(registered, "subject_no", "left_semi"), root, sql)
    assert ok, message
    [folder] = glob.glob(f"{tmp_out}/delivery/window/run_id=*/extract=*")
    written = {int(name.split("=")[1]) for name in os.listdir(folder) if name.startswith("subject_no=")}
    assert written == {r[0] for r in rows.select("subject_no").distinct().collect()}
    known = {r["subject_no"] for r in StateStore(spark, f"{tmp_out}/state").appended("registry", REGISTRY).collect()}
    assert written <= known | {r[0] for r in registered.collect()}


def test_passes_leave_pages_cursors_and_records(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "sf0.001")
    record = jobs.run_audit(spark, root, tmp_out).select("subject_no", "status", "pages", "rows", "unmatched")
    ok, message = compare(record, root, reference_sql.PASS_RECORD)
    assert ok, message
    assert glob.glob(f"{tmp_out}/delivery/LF/pass_no=0/subject=*/page=*/*.csv")
    # The next call in the same folder goes on from the saved cursors and finds nothing new.
    assert jobs.numeric_increment(spark, root, tmp_out).isEmpty()
    saved = StateStore(spark, f"{tmp_out}/state").snapshot("cursors", CURSORS)
    ahead = record.where("rows > 0").select("subject_no").join(saved.where("extract = 'numeric'"), "subject_no", "left_anti")
    assert ahead.isEmpty() and not saved.isEmpty()


def test_readers_see_all_pages_of_a_pass_or_none(spark, data_dir, tmp_out, monkeypatch):
    run = Extraction(load_tables(spark, os.path.join(data_dir, "sf0.001")), Secret(spark, b"made-up test secret"), DEFAULT)
    with monkeypatch.context() as fault:
        # A made-up fault between the pages and the cursors.
        fault.setattr(IncrementRun, "write_cursors", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            IncrementRun(run, tmp_out).numeric_pages()
    pages = set(glob.glob(f"{tmp_out}/delivery/LF/pass_no=0/subject=*/page=*"))
    assert pages and finished_pages(spark, tmp_out, NUMERIC) is None
    read = IncrementRun(run, tmp_out).numeric_pages().rows.count()
    assert set(glob.glob(f"{tmp_out}/delivery/LF/pass_no=*/subject=*/page=*")) == pages
    assert finished_pages(spark, tmp_out, NUMERIC).count() == read


def test_id_list_registry_and_manifest_are_written(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "sf0.001")
    wanted = [r["value"] for r in jobs.cohort_build(spark, root, f"{tmp_out}/a").orderBy(F.desc("cohort_ts"), "patient_id").collect()]
    assert [r[0] for r in read_id_list(spark, f"{tmp_out}/a/id_list").collect()] == wanted
    assert len(wanted) == jobs.cohort_id_list(spark, root, f"{tmp_out}/b").count() == read_id_list(spark, f"{tmp_out}/b/id_list").count()
    whole = jobs.pseudonym_registry_update(spark, root, f"{tmp_out}/c")
    again = jobs.pseudonym_registry_update(spark, root, f"{tmp_out}/c")
    added = StateStore(spark, f"{tmp_out}/c/state").appended("registry", REGISTRY)
    assert not added.isEmpty() and whole.count() == again.count() == load_tables(spark, root).registry.count() + added.count()
    manifest = jobs.manifest_refresh(spark, root, f"{tmp_out}/d")
    assert manifest.exceptAll(StateStore(spark, f"{tmp_out}/d").snapshot("manifest", MANIFEST)).isEmpty()
    sent = spark.read.parquet(f"{tmp_out}/d/files").select("rel_path")
    assert sent.exceptAll(manifest.where("run_id = 'run-next'").select("rel_path")).isEmpty() and not sent.isEmpty()


def test_rendered_pages_have_a_header(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "sf0.001")
    lines = sorted(r["line"] for r in jobs.extract_csv_render(spark, root, tmp_out).collect())
    want = duckdb_rows(root, reference_sql.REGISTERED_NUMERIC_EXTRACT)
    found = []
    for path in glob.glob(f"{tmp_out}/pages/subject=*/page=*/*.txt"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rest = file.read().split("\r\n")[:-1]
        assert header.startswith('"timestamp";"sequence_number";"value"') and rest
        found += rest
    assert sorted(found) == lines and len(lines) == len(want)
    fields = {tuple(f[i] for i in (1, 3, 7, 9, 10, 11)) for f in csv.reader(lines, delimiter=";")}
    columns = ["sequence_number", "id", "label", "unit_label", "bed_label", "clinical_unit"]
    assert fields == {tuple("" if v is None or v != v else str(v) for v in r) for r in want[columns].astype(object).itertuples(index=False)}


@pytest.mark.parametrize("kind", [NUMERIC, WAVE])
def test_first_pages_stop_early(spark, data_dir, kind):
    run = Extraction(load_tables(spark, os.path.join(data_dir, "sf0.001")), Secret(spark, b"made-up test secret"), DEFAULT.with_(numeric_page_size=7, wave_page_size=3))
    rows = run.window_rows(kind, end=None)
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("subject_no").orderBy(*_order_on_real(kind))))
    columns = ["subject_no", "real_ts", "sequence_number", "id", "def_ts", "label"]
    want = numbered.where(F.col("n") <= kind.page_size(run.params)).select(*columns)
    got = run.first_page(kind).select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and not got.isEmpty()


def test_numbers_of_one_day_spread_over_tasks(spark):
    day = F.timestamp_seconds(F.lit(1_767_225_600))
    ids = spark.range(50_000).select(F.concat(F.lit("k"), F.lpad("id", 6, "0")).alias("k"), day.alias("ts"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_all(ids.repartition(5), [F.desc("ts"), F.col("k")])
        tasks = numbered.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
        assert len(tasks) > 3 and numbered.where(F.col("position") != F.substring("k", 2, 6).cast("long") + 1).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_even_splits(spark):
    # Made-up times: most rows in one hour, a fifth at one instant, and few over a year.
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    seconds = [i * 0.7 for i in range(5000)] + [1234.0] * 1500 + [i * 30_000.0 for i in range(1000)]
    samples = spark.createDataFrame([(start + timedelta(seconds=s),) for s in seconds], "ts timestamp").cache()
    for reads in (1, 4, 16, 100):
        splits = even_splits(samples, reads)
        rows = splits.orderBy("split_no").collect()
        assert [r["split_no"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= reads
        assert rows[0]["from_ts"] is None and rows[-1]["to_ts"] is None and [r["to_ts"] for r in rows[:-1]] == [r["from_ts"] for r in rows[1:]]
        assert all(0 < r["rows"] <= 1.1 * len(seconds) / reads + 1501 for r in rows)
        assert [samples.where(p).count() for p in split_predicates(splits)[:20]] == [r["rows"] for r in rows[:20]]
    assert even_splits(samples.where("false")).isEmpty()


def test_small_pages_are_written_by_many_tasks(spark, tmp_out):
    # Made-up pages. The second write is another try, with fewer pages.
    rows = spark.range(40).selectExpr("concat('subj', id) AS subject", "'p' AS page", "cast(id AS string) AS v")
    write_extract_pages(rows, f"{tmp_out}/pages", ["v"])
    write_extract_pages(rows.where("v < 30"), f"{tmp_out}/pages", ["v"])
    files = glob.glob(f"{tmp_out}/pages/*/*/*.csv")
    assert len(files) == 30 and len({os.path.basename(f).split("-")[1] for f in files}) > 3
