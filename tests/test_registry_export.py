"""The encrypted registry text, the leak scan of long files and repeated snapshot ingests."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from monitrail import jobs
from monitrail.operators.delivery import decrypt_registry, encrypt_registry, leak_scan, registry_digest, registry_text
from monitrail.operators.reports import duplicate_keys
from monitrail.plans.snapshot import ingest_snapshots
from monitrail.schemas import REGISTRY
from monitrail.secrets import new_key
from monitrail.sources.tables import load_tables
from tables import make_tables


def plain_text(registry) -> bytes:
    lines = [f"{r['subject_no']};{r['lifetime_id']};{r['day_offset']}" for r in registry.orderBy("subject_no").collect()]
    return "\n".join(["subject_no;lifetime_id;day_offset", *lines, ""]).encode()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_registry_is_the_whole_text(spark, data_dir, tmp_out, folder):
    root = os.path.join(data_dir, folder)
    registry = load_tables(spark, root).registry
    text = plain_text(registry)
    for _ in range(2):
        [got] = jobs.registry_encrypted_export(spark, root, tmp_out).collect()
        assert tuple(got) == (registry.count(), hashlib.sha256(text).hexdigest())
    assert text not in b"".join(bytes(r["payload"]) for r in spark.read.parquet(f"{tmp_out}/registry").collect())


def test_registry_blocks_join_to_one_text(spark):
    rows = [(n, f"id{n}", f"ID {n} é", 11_000 + n) for n in (1, 2, 9, 10, 11, 35, 400)]
    registry = spark.createDataFrame(rows, REGISTRY).repartition(3)
    key = new_key(spark)
    encrypted = encrypt_registry(registry, key.column(), block_size=10)
    assert encrypted.count() == 5
    blocks = decrypt_registry(encrypted, key.column())
    assert b"".join(bytes(r["plain"]) for r in blocks.orderBy("block").collect()) == plain_text(registry)
    assert registry_digest(blocks).first()["rows"] == 7
    with pytest.raises(Exception, match="AES"):
        decrypt_registry(encrypted, new_key(spark).column()).collect()


def test_empty_registry_is_a_header(spark):
    [got] = registry_digest(registry_text(spark.createDataFrame([], REGISTRY))).collect()
    assert tuple(got) == (0, hashlib.sha256(b"subject_no;lifetime_id;day_offset\n").hexdigest())


def test_leak_scan_finds_identifiers_across_pieces(spark):
    # Made-up identifiers at every place around the ends of pieces of ten characters.
    files = spark.createDataFrame([(f"f{n}", "." * n + "AB12345678" + "é" * 7) for n in range(25)] + [("clean", "." * 50)], "path string, text string")
    terms = spark.createDataFrame([("ab12345678",), ("zz99999",)], "term string")
    got = leak_scan(files.select("path", F.encode("text", "UTF-8").alias("content")), terms, piece=10)
    assert {tuple(r) for r in got.collect()} == {(f"f{n}", "content", 1) for n in range(25)}


def test_repeated_blocks_are_compared_by_content(spark):
    at = datetime(2026, 1, 5, 8, tzinfo=timezone.utc)
    rows = [("P", 1, at, 1, b"ab"), ("P", 1, at, 1, b"ab"), ("P", 1, at, 2, b"ab"), ("P", 1, at, 2, b"ac"), ("P", 1, at, 3, None), ("P", 1, at, 3, b"")]
    rows += [("P", 1, at, 4, None), ("P", 1, at, 4, None), ("P", 1, at, 5, b"x")]
    samples = spark.createDataFrame(rows, "patient_id string, wave_id long, ts timestamp, sequence_number long, wave_samples binary")
    got = duplicate_keys(samples, "wave_id", "wave_samples", "wave").collect()
    assert {(r["sequence_number"], r["copies"], r["identical"]) for r in got} == {(1, 2, True), (2, 2, False), (3, 2, False), (4, 2, True)}


def test_a_snapshot_is_never_mixed_with_an_older_one(spark, tmp_out):
    tables = make_tables(spark, patient_list=[("P1", "2501010000001")])
    ingest_snapshots(tables, f"{tmp_out}/first").collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest_snapshots(tables, f"{tmp_out}/first")
    assert ingest_snapshots(tables, f"{tmp_out}/second").where("table_name = 'patient_list'").first()["accepted_rows"] == 1
