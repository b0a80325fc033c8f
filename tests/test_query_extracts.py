"""Extracts written as query text, and sample stores."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from monitrail.plans.query_extracts import  QueryExtract, checked
from monitrail.schemas import NUMERIC_VALUE
from monitrail.sources.sample_store import add_samples, patient_bucket, since, stored_samples
from tables import make_tables

NEEDED = "patient_id, ts, sequence_number, numeric_id AS id"


@pytest.mark.parametrize(
    "text, reason",
    [
        (f"SELECT {NEEDED} FROM {{numeric_value}} -- all of them", None),
        (f"WITH v AS (SELECT * FROM {{numeric_value}}) SELECT {NEEDED}, current_date() AS d FROM v", None),
        ("SELECT patient_id, ts, numeric_id AS id FROM {numeric_value}", "column sequence_number is missing"),
        (f"SELECT {NEEDED} FROM {{numeric_values}}", "there is no table 'numeric_values'"),
        (f"SELECT {NEEDED} FROM nowhere", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT patient_id, '2026' AS ts, 0 AS sequence_number, 1 AS id FROM {numeric_value}", "column ts has type string"),
        (f"SELECT {NEEDED}, value, value FROM {{numeric_value}}", "two columns have the same name"),
        ("DROP TABLE {numeric_value}", ""),
        ("SELECT {", "braces"),
        ("", ""),
    ],
)
def test_texts_are_checked(spark, text, reason):
    found, refused = checked(QueryExtract("x", text), make_tables(spark))
    assert (found is None) == (reason is not None)
    assert refused is None if reason is None else reason in refused


def test_a_store_reads_only_what_can_be_new(spark, tmp_out):
    # Made-up samples of 40 patients over 60 days.
    day = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(f"P{p}", 1, day + timedelta(days=d), d, 1.0) for p in range(40) for d in range(60)]
    samples = spark.createDataFrame(rows, NUMERIC_VALUE.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in NUMERIC_VALUE.fields])
    for part in (samples.where("sequence_number < 50"), samples.where("sequence_number >= 50")):
        add_samples(part, f"{tmp_out}/store")
    starts = spark.createDataFrame([("P0", day), ("P1", day + timedelta(days=55)), ("P2", day + timedelta(days=57))], "patient_id string, start_ts timestamp")
    wanted = {r[0] for r in starts.select(patient_bucket()).collect()}
    assert len(wanted) == 3
    store = stored_samples(spark, f"{tmp_out}/store", NUMERIC_VALUE)
    # Files of other patients are overwritten with text that is no Parquet: reading one would fail.
    for folder in os.listdir(f"{tmp_out}/store"):
        if folder.startswith("patient_bucket=") and int(folder.split("=")[1]) not in wanted:
            for name in os.listdir(f"{tmp_out}/store/{folder}"):
                with open(f"{tmp_out}/store/{folder}/{name}", "w") as file:
                    file.write("made-up fault")
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "false")
    read = since(store, starts)
    found = {r["patient_id"]: r["n"] for r in read.groupBy("patient_id").agg(F.count("*").alias("n")).collect()}
    assert found["P0"] == 60 and found["P1"] == 5 and found["P2"] == 3
    assert since(samples, starts).count() == 40 * 60
