"""Jobs whose result no SQL states, checked against plain-Python versions on the given tables.

Identity clusters against a union-find, the leak scan against substring search, pointer files
against a line parser, the approximate reports against exact ranks and counts, encryption by
round trip, day offsets by range and stability.
"""

from __future__ import annotations

import hashlib
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from monitrail import jobs
from monitrail.operators.delivery import encrypt_payloads, leak_scan, leak_terms, route_files
from monitrail.operators.identity import connected_patients
from monitrail.operators.pseudonyms import day_offset
from monitrail.operators.reports import earliest_value, ward_at_sample
from monitrail.secrets import Secret
from monitrail.sources.files import with_rel_path
from monitrail.sources.tables import load_tables

FOLDERS = [f for f in ("sf0.001", "odd") if f == "sf0.001" or os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def union_find_clusters(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, key in edges:
        a, b = find(("p", pid)), find(("k", key))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        pids = sorted(n[1] for n in nodes if n[0] == "p")
        keys = sum(1 for n in nodes if n[0] == "k")
        for p in pids:
            out[p] = (pids[0], keys)
    return out


def test_identity_clusters_equal_union_find(spark, root):
    t = load_tables(spark, root)
    got = {r.patient_id: (r.cluster_id, r.keys) for r in jobs.identity_clusters(spark, root).collect()}
    from monitrail.operators.cohort import identifier_rows
    from monitrail.operators.identity import identity_edges

    ids = identifier_rows(t.patient_attribute)
    edges = [(r.patient_id, r.id_key) for r in identity_edges(ids, t.patient_list).collect()]
    want = union_find_clusters(edges)
    # Patients without any usable key are clusters of their own.
    for pid in {r.patient_id for r in t.patient_list.select("patient_id").union(ids.select("patient_id")).collect()}:
        if pid is not None and pid not in want:
            want[pid] = (pid, 0)
    assert got == want


def test_identity_clusters_converge_on_a_long_chain(spark):
    # A made-up chain p0 - k0 - p1 - k1 - ... needs many label-propagation rounds.
    n = 40
    edges = [(f"p{i:02d}", f"k{i}") for i in range(n)] + [(f"p{i + 1:02d}", f"k{i}") for i in range(n)]
    e = spark.createDataFrame(edges, "patient_id string, id_key string")
    nodes = e.select("patient_id").distinct()
    got = {r.patient_id: (r.cluster_id, r.keys) for r in connected_patients(nodes, e).collect()}
    assert got == {f"p{i:02d}": ("p00", n) for i in range(n + 1)}


def brute_force_leaks(spark, t):
    terms = set()
    for r in t.registry.select("lifetime_id").collect():
        if r[0] is not None:
            terms.add(r[0].strip(" "))
    for r in t.patient_list.collect():
        for v in (r.patient_id, r.lifetime_id):
            if v is not None:
                terms.add(v.strip(" "))
    terms = {x.lower() for x in terms if len(x) >= 6}
    out = set()
    for r in t.source_files.select("path", "content").collect():
        text = bytes(r.content).decode("utf-8", errors="replace").lower()
        for kind, hay in (("path", r.path.lower()), ("content", text)):
            hits = {x for x in terms if x in hay}
            if hits:
                out.add((r.path, kind, len(hits)))
    return out


def test_leak_scan_equals_substring_search(spark, root):
    t = load_tables(spark, root)
    want = brute_force_leaks(spark, t)
    got = {tuple(r) for r in jobs.identifier_leak_scan(spark, root).collect()}
    assert got == want


def test_leak_scan_ignores_case_short_terms_and_bad_bytes(spark):
    # Made-up files and identifiers.
    files = spark.createDataFrame(
        [
            ("/x/subj1/AB1234567.csv", datetime(2026, 1, 1), 3, b"clean"),
            ("/x/subj2/a.csv", datetime(2026, 1, 1), 20, b"\xff\xfe id ab1234567 and ZZ99999 "),
            ("/x/subj3/a.csv", datetime(2026, 1, 1), 8, b"abc12 only"),
        ],
        "path string, modification_time timestamp, length long, content binary",
    )
    registry = spark.createDataFrame([(1, "ab1234567", " AB1234567 ", 12000)], "subject_no long, id_key string, lifetime_id string, day_offset int")
    plist = spark.createDataFrame([("ZZ99999", None), ("abc12", "abc12")], "patient_id string, lifetime_id string")
    got = {tuple(r) for r in leak_scan(route_files(files), leak_terms(registry, plist)).collect()}
    assert got == {("/x/subj1/AB1234567.csv", "path", 1), ("/x/subj2/a.csv", "content", 2)}


POINTER = re.compile(r"^subj([0-9]+)/ptr_export_(LF|HF)\.txt$")


def parse_int(s):
    try:
        return int(s)
    except (TypeError, ValueError):
        return None


def parse_ts(s):
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f %z")
    except (TypeError, ValueError):
        return None


def test_pointer_files_equal_line_parser(spark, root):
    t = load_tables(spark, root)
    want = {}
    for r in with_rel_path(t.source_files).select("rel_path", "content").collect():
        m = POINTER.match(r.rel_path)
        if not m:
            continue
        fields = (bytes(r.content).decode("utf-8", errors="replace").strip().split(";") + [None] * 3)[:3]
        ts = parse_ts(fields[2].strip() if fields[2] is not None else None)
        want[(int(m.group(1)), "numeric" if m.group(2) == "LF" else "wave")] = (
            parse_int(fields[0]),
            parse_int(fields[1]),
            None if ts is None else ts.timestamp(),
        )
    got = {
        (r.subject_no, r.extract): (r.counter, r.sequence_number, None if r.ts is None else r.ts.timestamp())
        for r in jobs.pointer_file_parse(spark, root).collect()
    }
    assert got == want


def test_quantile_ranks_within_one_percent(spark, root):
    t = load_tables(spark, root)
    labels = earliest_value(t.numeric_def, F.col("label"))
    vals = t.numeric_value.where(F.col("value").isNotNull())
    exact = {}
    for r in vals.join(labels, vals["numeric_id"] == labels["id"]).select(F.col("v").alias("label"), "value").collect():
        exact.setdefault(r.label, []).append(r.value)
    got = jobs.numeric_value_quantiles(spark, root).collect()
    assert {r.label for r in got} == set(exact)
    for r in got:
        xs = sorted(exact[r.label])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_distinct_patients_within_error(spark, root):
    t = load_tables(spark, root)
    exact = (
        ward_at_sample(t.numeric_value.select("patient_id", "ts"), t.patient_state)
        .groupBy(F.to_date("ts").alias("day"), "ward")
        .agg(F.countDistinct("patient_id").alias("exact"))
    )
    got = jobs.distinct_patients_per_ward_approx(spark, root)
    pairs = exact.join(got, [exact["day"].eqNullSafe(got["day"]), exact["ward"].eqNullSafe(got["ward"])], "full").collect()
    assert pairs
    for r in pairs:
        assert r.exact is not None and r.patients is not None
        assert abs(r.patients - r.exact) <= max(0.05 * r.exact, 2)


def test_payload_encryption_round_trips_and_rejects_a_wrong_key(spark, root):
    t = load_tables(spark, root)
    chosen = jobs.payload_encryption(spark, root).collect()
    assert all(r.round_trip for r in chosen)
    contents = {r.path: bytes(r.content) for r in t.source_files.collect()}
    routed = {r.rel_path: contents[r.path] for r in route_files(t.source_files).select("rel_path", "path").collect()}
    assert all(r.plain_sha256 == hashlib.sha256(routed[r.rel_path]).hexdigest() for r in chosen)

    key = Secret(spark, b"0123456789abcdef0123456789abcdef")  # made-up 32-byte test key
    other = Secret(spark, b"fedcba9876543210fedcba9876543210")  # made-up 32-byte test key
    enc = encrypt_payloads(route_files(t.source_files).limit(5), key.column())
    wrong = enc.select(F.try_aes_decrypt("payload", other.column(), F.lit("GCM")).alias("p")).collect()
    assert wrong and all(r.p is None for r in wrong)


def test_day_offsets_are_in_range_stable_and_secret_dependent(spark):
    keys = spark.createDataFrame([(f"id{i}",) for i in range(400)], "id_key string")
    a = Secret(spark, b"made-up secret a")
    b = Secret(spark, b"made-up secret b")
    first = {r.id_key: r.o for r in keys.select("id_key", day_offset("id_key", a.column()).alias("o")).collect()}
    again = {r.id_key: r.o for r in keys.repartition(7).select("id_key", day_offset("id_key", a.column()).alias("o")).collect()}
    other = {r.id_key: r.o for r in keys.select("id_key", day_offset("id_key", b.column()).alias("o")).collect()}
    assert first == again
    assert all(10_950 <= v < 21_900 for v in first.values())
    assert len(set(first.values())) > 300
    assert sum(first[k] == other[k] for k in first) < 10
