"""Delivery passes over files that grow, shrink and change."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timedelta, timezone

import pytest

from monitrail.plans.growing_delivery import deliver_growth, restored_files
from monitrail.secrets import Secret
from monitrail.sources.files import scan_files

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def test_only_the_new_part_of_a_file_is_sent(spark, tmp_out):
    # Made-up files and key.
    key = Secret(spark, b"0123456789abcdef0123456789abcdef")
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)

    def run(second, **contents):
        rows = [(f"file:/out/subj1/{n.replace('_', '.')}", start + timedelta(seconds=second if c != before.get(n) else times[n]), len(c), c) for n, c in contents.items()]
        times.update({n: second for n, c in contents.items() if c != before.get(n)})
        before.update(contents)
        got = deliver_growth(spark.createDataFrame(rows, SCHEMA), tmp_out, key, "/out/").collect()
        held = {r["rel_path"]: bytes(r["content"]) for r in restored_files(spark, tmp_out, key).collect()}
        assert {r["rel_path"]: r["held_sha256"] for r in got} == {r["rel_path"]: hashlib.sha256(held[r["rel_path"]]).hexdigest() for r in got}
        return {r["rel_path"][6:]: (r["action"], r["sent_bytes"]) for r in got}, {p[6:]: c for p, c in held.items()}

    times, before = {}, {}
    page = b"\x00\xff made-up page line\r\n" * 200
    first, _ = run(1, a_csv=page, b_csv=b"", c_log=b"one", d_csv=b"12345678")
    assert first == {"a.csv": ("send", len(page)), "b.csv": ("send", 0), "c.log": ("copy", 3), "d.csv": ("send", 8)}
    stored = spark.read.parquet(f"{tmp_out}/parts").where("encrypted").selectExpr("sum(length(payload))").first()[0]
    assert stored < len(page) / 4
    same, _ = run(2, a_csv=page, b_csv=b"", c_log=b"one", d_csv=b"12345678")
    assert set(same.values()) == {("skip", 0)}
    grown, held = run(3, a_csv=page + b"more", b_csv=b"new", c_log=b"one two", d_csv=b"1234567")
    assert grown == {"a.csv": ("send", 4), "b.csv": ("send", 3), "c.log": ("copy", 4), "d.csv": ("conflict", 0)}
    assert held == {"a.csv": page + b"more", "b.csv": b"new", "c.log": b"one two", "d.csv": b"12345678"}
    changed, held = run(4, a_csv=b"+++" + page + b"more", c_log=b"two", d_csv=b"1234567")
    assert changed == {"a.csv": ("send", len(page) + 7), "c.log": ("copy", 3), "d.csv": ("conflict", 0)}
    assert held["b.csv"] == b"new" and held["a.csv"] == b"+++" + page + b"more"


def test_unchanged_files_are_not_read_again(spark, tmp_out):
    # Made-up files and key.
    key = Secret(spark, b"0123456789abcdef0123456789abcdef")
    source = f"{tmp_out}/srv/extract/subj1"
    os.makedirs(source)
    for name, text in (("old.csv", "first page"), ("new.csv", "second page")):
        with open(f"{source}/{name}", "w") as file:
            file.write(text)
        os.utime(f"{source}/{name}", (1_700_000_000, 1_700_000_000))
    assert deliver_growth(scan_files(spark, f"{tmp_out}/srv"), f"{tmp_out}/dest", key).count() == 2
    # The content of an unchanged file is swapped behind its length and time: only a pass that reads it can tell.
    with open(f"{source}/old.csv", "w") as file:
        file.write("FIRST PAGE")
    os.utime(f"{source}/old.csv", (1_700_000_000, 1_700_000_000))
    with open(f"{source}/new.csv", "a") as file:
        file.write(" and more")
    got = {r["rel_path"]: (r["action"], r["sent_bytes"]) for r in deliver_growth(scan_files(spark, f"{tmp_out}/srv"), f"{tmp_out}/dest", key).collect()}
    assert got == {"subj1/old.csv": ("skip", 0), "subj1/new.csv": ("send", 9)}


def test_a_wrong_key_saves_no_manifest(spark, tmp_out):
    # Made-up file and keys; the second key can't open what the first pass sent.
    when = datetime(2026, 1, 1, tzinfo=timezone.utc)
    deliver_growth(spark.createDataFrame([("/out/a.csv", when, 4, b"page")], SCHEMA), tmp_out, Secret(spark, b"0" * 32), "/out/")
    grown = spark.createDataFrame([("/out/a.csv", when + timedelta(1), 9, b"page two ")], SCHEMA)
    with pytest.raises(Exception):
        deliver_growth(grown, tmp_out, Secret(spark, b"1" * 32), "/out/")
    again = deliver_growth(grown, tmp_out, Secret(spark, b"0" * 32), "/out/").first()
    assert (again["pass_no"], again["action"], again["sent_bytes"]) == (2, "send", 5)
