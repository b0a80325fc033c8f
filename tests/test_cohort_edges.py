"""Edge cases of cohort selection, admissions, pseudonyms and band joins (made-up patients)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from monitrail.config import DEFAULT, utc
from monitrail.operators import admissions as adm
from monitrail.operators import cohort as coh
from monitrail.operators import pseudonyms as ps
from monitrail.operators.signals import NUMERIC, label_window, time_slice
from monitrail.plans.extraction import Extraction
from monitrail.secrets import Secret
from tables import make_tables

T0 = utc(2026, 1, 10)


def attr(pid, value, name="LifetimeID", ts=T0):
    return (pid, ts, name, value)


def state(pid, ts, st, unit="NEO-A", bed="B1"):
    return (pid, ts, st, unit, bed)


def test_identifier_rows_keep_only_real_values(spark):
    t = make_tables(
        spark,
        patient_attribute=[attr("P1", None), attr("P1", ""), attr("P1", "   "), attr("P1", "TEST"), attr("P1", "A1"),
                           attr("P1", "A2", name="Weight"), attr("P1", "A3", name="LIFETIMEID  ")],
    )
    ids = coh.drop_denylisted(coh.identifier_rows(t.patient_attribute))
    assert sorted(r.value for r in ids.collect()) == ["A1", "A3"]


def test_collapse_takes_greatest_in_text_order(spark):
    t = make_tables(spark, patient_attribute=[attr("P1", "9"), attr("P1", "1000"), attr("P2", "A1"), attr("P2", "unknown")])
    rows = {r.patient_id: r for r in coh.collapse_identity(coh.identifier_rows(t.patient_attribute)).collect()}
    assert rows["P1"].value == "9" and rows["P2"].value == "unknown"
    valid = {r.patient_id: r.is_valid for r in coh.split_valid_ids(coh.collapse_identity(coh.identifier_rows(t.patient_attribute))).collect()}
    assert valid == {"P1": True, "P2": False}


def test_cohort_ward_and_discharge_rules(spark):
    cutoff = utc(2026, 2, 1)
    t = make_tables(
        spark,
        patient_attribute=[attr(p, f"{i}00") for i, p in enumerate(["P1", "P2", "P3", "P4", "P5"], 1)],
        patient_state=[
            # P1: in a listed ward once, elsewhere now -> kept
            state("P1", T0, 1), state("P1", T0 + timedelta(days=5), 1, unit="CCU"),
            # P2: discharged before the cut-off, readmitted after it -> excluded
            state("P2", T0, 1), state("P2", T0 + timedelta(days=2), 2), state("P2", utc(2026, 3, 1), 1),
            # P3: admitted and discharged tied exactly at the cut-off -> excluded
            state("P3", cutoff, 1), state("P3", cutoff, 2),
            # P4: no row by the cut-off -> kept
            state("P4", utc(2026, 3, 1), 1),
            # P5: never in a listed ward -> not in the cohort
            state("P5", T0, 1, unit="ICU-ADULT"),
        ],
    )
    cohort = coh.build_cohort(t.patient_attribute, t.patient_state, DEFAULT)
    assert sorted(r.patient_id for r in cohort.collect()) == ["P1", "P4"]


def test_pick_admission_takes_latest_and_skips_unadmitted(spark):
    t = make_tables(
        spark,
        patient_list=[("P1", "ID-1"), ("P2", "id-1 "), ("P3", "ID-3")],
        patient_state=[state("P1", T0, 1, bed="B1"), state("P2", T0 + timedelta(days=3), 1, bed="B2"), state("P3", T0, 0)],
    )
    picks = {r.id_key: r for r in adm.admission_per_id(t.patient_list, t.patient_state).collect()}
    assert set(picks) == {"id-1"} and picks["id-1"].patient_id == "P2" and picks["id-1"].bed_label == "B2"


def test_time_slice_is_half_open(spark):
    start, end = utc(2026, 2, 1), utc(2026, 2, 8)
    t = make_tables(spark, numeric_value=[("P1", 1, start, 1, 1.0), ("P1", 1, end, 2, 2.0)])
    assert [r.sequence_number for r in time_slice(t.numeric_value, start, end).collect()] == [1]
    assert sorted(r.sequence_number for r in time_slice(t.numeric_value, start, None).collect()) == [1, 2]


def test_band_join_edges_and_repeats(spark):
    start, end = utc(2026, 2, 1), utc(2026, 2, 8)
    h2 = timedelta(hours=2)
    defs = [
        (1, start - h2, None, None, None, "A", None, "u", None, None, None, None, None, None, None),
        (2, end + h2, None, None, None, "B", None, "u", None, None, None, None, None, None, None),
        (3, start, None, None, None, "C1", None, "u", None, None, None, None, None, None, None),
        (3, start + timedelta(days=1), None, None, None, "C2", None, "u", None, None, None, None, None, None, None),
    ]
    samples = [("P1", i, start + timedelta(hours=1), i, 1.0) for i in (1, 2, 3)]
    t = make_tables(spark, numeric_value=samples, numeric_def=defs)
    rows = label_window(t.numeric_value, t.numeric_def, NUMERIC, start, end, 2).collect()
    per_id = {}
    for r in rows:
        per_id.setdefault(r.numeric_id, []).append(r.label)
    assert {k: sorted(v) for k, v in per_id.items()} == {1: ["A"], 3: ["C1", "C2"]}


def test_pseudonyms_are_stable_and_match_whole_values(spark):
    secret = Secret(spark, b"made-up test secret")
    registry = spark.createDataFrame([(1, "12000", "12000", 12000), (2, "12+34", "12+34", 15000)], "subject_no long, id_key string, lifetime_id string, day_offset int")
    cands = spark.createDataFrame(
        [("12000", "12000", T0), ("12+34", "12+34", T0), ("o'brien1", "O'Brien1", T0), ("120", "120", T0 + timedelta(days=1))],
        "id_key string, lifetime_id string, latest_cohort_ts timestamp",
    )
    new_rows, whole = ps.extend_registry(registry, cands, secret.column())
    got = {r.id_key: r for r in whole.collect()}
    assert got["12000"].subject_no == 1 and got["12+34"].subject_no == 2
    assert got["120"].subject_no == 3 and got["o'brien1"].subject_no == 4  # newest cohort time first
    assert all(10950 <= r.day_offset < 21900 for r in new_rows.collect())
    again, _ = ps.extend_registry(whole, cands, secret.column())
    assert again.count() == 0
    spread = ps.extend_registry(registry, cands.repartition(3), secret.column())[0]
    assert {r.id_key: r.day_offset for r in spread.collect()} == {r.id_key: r.day_offset for r in new_rows.collect()}


def test_day_offsets_spread_and_depend_on_secret(spark):
    ids = spark.range(200).select(F.concat(F.lit("ID"), F.col("id").cast("string")).alias("k"))
    a = Secret(spark, b"made-up secret a").column()
    b = Secret(spark, b"made-up secret b").column()
    rows = ids.select(ps.day_offset("k", a).alias("a"), ps.day_offset("k", b).alias("b")).collect()
    assert len({r.a for r in rows}) > 150 and all(10950 <= r.a < 21900 for r in rows)
    assert sum(r.a == r.b for r in rows) < 10


def test_secret_never_appears_in_the_plan(spark, capsys):
    t = make_tables(
        spark,
        patient_attribute=[attr("P1", "2501010000001")],
        patient_state=[state("P1", T0, 1)],
        patient_list=[("P1", "2501010000001")],
    )
    run = Extraction(t, Secret(spark, b"PLAN-LEAK-CANARY-0123456789"), DEFAULT)
    run.registry_update()[0].explain("extended")
    out = capsys.readouterr().out
    assert "PLAN-LEAK-CANARY" not in out and b"PLAN-LEAK-CANARY".hex() not in out.lower()


def test_approved_cohort_reads_allowlist_only(spark, tmp_out):
    t = make_tables(
        spark,
        patient_attribute=[attr("P1", "2501010000001"), attr("P2", "2501010000002"), attr("P3", "2501010000003")],
        patient_state=[state(p, T0, 1) for p in ("P1", "P2", "P3")],
        numeric_value=[("P1", 1, T0, 1, 1.0), ("P3", 1, T0, 1, 1.0)],
        allowlist=[("2501010000001 ",), ("2501010000002",), (None,)],
    )
    path = f"{tmp_out}/allow"
    t.allowlist.write.parquet(path)
    allow = spark.read.parquet(path)
    cohort = coh.build_cohort(t.patient_attribute, t.patient_state)
    got = coh.approved_cohort(cohort, t.numeric_value, allow).collect()
    assert [(r.patient_id, r.approved) for r in got] == [("P1", 1)]
    assert spark.read.parquet(path).count() == 3
