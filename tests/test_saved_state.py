"""Passes in a row: what deliveries and extraction passes leave behind for the next one."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from monitrail.config import DEFAULT
from monitrail.functions.timefn import format_ts, from_wall_clock, months_before, wall_clock
from monitrail.plans.delivery import sync_encrypted
from monitrail.plans.extraction import Extraction
from monitrail.plans.increment import IncrementRun, passes_in_a_row
from monitrail.schemas import CURSORS, MANIFEST, REGISTRY
from monitrail.secrets import Secret
from monitrail.sources.state import StateStore
from monitrail.sources.tables import load_tables


def test_deliveries_add_up_and_hold_no_plain_data(spark, tmp_out):
    # Made-up files and key.
    when = datetime(2026, 1, 1, tzinfo=timezone.utc)
    schema = "path string, modification_time timestamp, length long, content binary"

    def files(*names):
        return spark.createDataFrame([(f"file:/out/subj1/{n}", when, 12, f"secret {n}".encode()) for n in names], schema)

    registry = spark.createDataFrame([(1, "a1", "A1", 11000)], REGISTRY)
    key = Secret(spark, b"0123456789abcdef0123456789abcdef")
    store = StateStore(spark, tmp_out)
    for run_id, names in (("r1", ["a.csv", "b.csv"]), ("r2", ["c.csv", "note.log"])):
        sync_encrypted(files(*names), store.snapshot("manifest", MANIFEST), registry, tmp_out, key, run_id, "/out/")
    held = spark.read.parquet(f"{tmp_out}/files")
    assert {r["rel_path"] for r in held.collect()} == {f"subj1/{n}" for n in ("a.csv", "b.csv", "c.csv", "note.log")}
    plain = held.where("encrypted").select("rel_path", F.aes_decrypt("payload", key.column(), F.lit("GCM")).alias("p"))
    assert {(r["rel_path"], bytes(r["p"])) for r in plain.collect()} == {(f"subj1/{n}", f"secret {n}".encode()) for n in ("a.csv", "b.csv", "c.csv")}
    for folder, _, found in os.walk(tmp_out):
        for name in found:
            with open(os.path.join(folder, name), "rb") as file:
                assert b"secret a.csv" not in file.read()
    assert store.snapshot("manifest", MANIFEST).count() == 4


def test_second_pass_keeps_numbers_and_reads_only_new_rows(spark, data_dir, tmp_out):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    secret = Secret(spark, b"made-up test secret")
    ids = [r[0] for r in t.patient_attribute.where("lower(name) = 'lifetimeid'").select("patient_id").distinct().orderBy("patient_id").collect()]
    late = ids[: len(ids) // 3]
    early = t.with_(patient_attribute=t.patient_attribute.where(~F.col("patient_id").isin(late)), registry=spark.createDataFrame([], REGISTRY),
                    cursors=spark.createDataFrame([], CURSORS))
    first = IncrementRun(Extraction(early, secret, DEFAULT), tmp_out)
    read = first.numeric_pages().rows.groupBy("subject_no").count().count()
    numbers = {r["id_key"]: r["subject_no"] for r in first.commit_registry().collect()}
    second = IncrementRun(Extraction(early.with_(patient_attribute=t.patient_attribute), secret, DEFAULT), tmp_out)
    again = {r["subject_no"] for r in second.numeric_pages().rows.select("subject_no").distinct().collect()}
    after = {r["id_key"]: r["subject_no"] for r in second.commit_registry().collect()}
    assert read and len(after) > len(numbers)
    assert numbers.items() <= after.items()
    assert len(set(after.values())) == len(after)
    assert not again & set(numbers.values())


def test_passes_in_a_row_read_no_sample_twice(spark, data_dir, tmp_out):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    run = Extraction(t, Secret(spark, b"made-up test secret"), DEFAULT)
    days = [datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 4, 1, tzinfo=timezone.utc)]
    read = passes_in_a_row(run, days, tmp_out).collect()
    ended = {(r["subject_no"], r["extract"]): r["last_ts"] for r in read if r["pass_no"] == 1}
    later = [r for r in read if r["pass_no"] == 2]
    assert ended and later
    assert all(r["first_ts"] >= ended.get((r["subject_no"], r["extract"]), r["first_ts"]) for r in later)
    delivered = spark.read.parquet(f"{tmp_out}/state/pass_rows").where("extract = 'numeric'").select("subject_no", "real_ts", "sequence_number", "id", "run_id")
    assert delivered.groupBy("subject_no", "real_ts", "sequence_number", "id").agg(F.countDistinct("run_id").alias("n")).where("n > 1").isEmpty()


def test_times_do_not_depend_on_the_session_zone(spark):
    # 00:30 and 01:30 UTC are the same wall-clock time in Warsaw on this day.
    rows = spark.range(1).select(F.explode(F.array(*[F.timestamp_micros(F.lit(1792888200000000 + i * 3600000000)) for i in range(3)])).alias("t"))
    before = months_before(datetime(2026, 3, 31, 12, tzinfo=timezone.utc), 1)
    asked = rows.select(
        format_ts("t"), F.unix_micros(before), wall_clock("t", "Europe/Warsaw").cast("string"), F.unix_micros(from_wall_clock(wall_clock("t")))
    )
    want = [tuple(r) for r in asked.collect()]
    assert want[0][0] == "2026-10-25 00:30:00.000 +00:00" and want[1][0] == "2026-10-25 01:30:00.000 +00:00"
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        assert [tuple(r) for r in asked.select("*").collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, tmp_out):
    from monitrail.operators.signals import NUMERIC
    from monitrail.streaming.extract_stream import StreamExtraction, run_until_caught_up

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    t.numeric_value.repartition(3).write.parquet(f"{tmp_out}/in/numeric_value.parquet")
    secret = Secret(spark, b"made-up test secret")
    counts = [
        run_until_caught_up(StreamExtraction(t, NUMERIC, f"{tmp_out}/{n}", secret), f"{root}/numeric_value.parque[t]").count()
        for n, root in (("file", os.path.join(data_dir, "sf0.001")), ("folder", f"{tmp_out}/in"))
    ]
    assert counts[0] == counts[1] > 0
