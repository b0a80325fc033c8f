"""The document operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from monitrail.llm import exact_dedup, language_id, language_model, line_dedup, mixing, repeated_text, segmentations, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, count int, component_id int"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Some documents, made-up odd ones, and columns named like those that operators make."""
    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).orderBy("doc_id").limit(60).collect()
    rows = [(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x", 1, 2) for r in real]
    odd = [None, "", " \t\n", "one", "One  two\nthree", "one two\tthree", "one two three", "Ж▁ 𝒳 \x00", "ab " * 4000, "ab " * 4000, "aaaa" * 300]
    rows += [(1000 + i, t, None, None, None, None, None, None) for i, t in enumerate(odd)]
    rows += [(r[0] + 2000, r[1] + " tail", *r[2:]) for r in rows[:12]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def least_reachable(ids, linked):
    labels = {i: i for i in ids}
    while True:
        new = {i: min(labels[j] for j in ids if j == i or linked(i, j)) for i in ids}
        if new == labels:
            return labels
        labels = new


def test_exact_duplicates(docs, texts):
    plain = {i: re.sub("[ \t-\r]+", " ", t) for i, t in texts.items()}
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), i == min(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    twice = docs.unionByName(docs)
    left = exact_dedup.drop_exact_duplicates(twice)
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(i for i, r in got.items() if r["kept"])


def test_mix_reaches_its_targets(docs):
    rows = mixing.fair_mix(docs).collect()
    total = sum(r["size"] for r in rows)
    longest = max(r["size"] for r in rows)
    by_source = {s: [r for r in rows if r["source"] == s] for s in {r["source"] for r in rows}}
    assert abs(sum(r["taken"] for r in rows) - 1.5 * total) <= longest
    assert math.isclose(sum(s[0]["target"] for s in by_source.values()), 1.5 * total)
    for group in by_source.values():
        size = sum(r["size"] for r in group)
        assert group[0]["source_size"] == size and group[0]["target"] <= 2 * size + 1e-6
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= longest + max(r["size"] for r in group)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.fair_mix(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r["times"] for r in rows)


def test_simhash_groups(docs, texts):
    prints = {i: simhash.simhash(t) for i, t in texts.items()}
    want = least_reachable(list(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash.simhash_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(want.values())


def test_large_buckets_give_the_same_groups():
    values = np.array([i ^ (i >> 1) for i in range(200)], dtype=np.uint64)
    a, b = simhash.near_links(values, np.array([0]), 1)
    assert len(a) == 199 and set(np.bitwise_count(a ^ b)) == {1}


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    profiles = language_id.learn_profiles(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0").select("lang", language_id.predicted(F.col("text"), profiles).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found if r["lang"]]) > 0.97
    identify = language_id.Identifier(profiles)
    assert [identify(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3


def test_texts_in_unlearned_languages_are_rejected(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # Made-up texts in a script that no profile has.
    odd = spark.createDataFrame([(-1, "Ένα μικρό κείμενο", None), (-2, "これは短い文章です", None)], docs.schema)
    left = {r["doc_id"] for r in language_id.identified_documents(docs.unionByName(odd)).collect()}
    assert left == {r["doc_id"] for r in docs.where("text rlike '[A-Za-z]'").collect()}


def test_repeated_passages(docs, texts):
    got = {r["doc_id"]: r for r in repeated_text.without_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        data = text.encode()
        windows = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen.update(windows)
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(data), len(gone))


def test_very_long_runs_are_whole():
    size = 2**24 + 5000
    runs = repeated_text._runs([b"a" * size], np.array([7]), repeated_text.DIGITS[:1], [])
    places = runs.column("place").to_numpy()
    covered = 0
    for place in np.sort(places):
        assert place >> 24 == covered
        covered += place & 2**24 - 1
    assert covered == size - repeated_text.WIDTH + 1 and len(set(runs.column("span").to_pylist())) == 1


def test_fuzzy_lines(spark):
    # Made-up lines.
    long = "the quick brown fox jumps over the lazy dog and runs far into the dark green forest"
    rows = [(2, f"{long}\nother"), (1, f"\n{long}!\nx"), (3, f"x\n{long} again and again until the night has come over the hills"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["position"]): r["kept"] for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(1, 1): True, (1, 2): True, (2, 0): False, (2, 1): True, (3, 0): False, (3, 1): True}
    assert {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()} == {
        1: rows[1][1], 2: "other", 3: rows[2][1][2:], 4: None, 5: "",
    }


def test_fuzzy_lines_follow_chains_of_edits(spark):
    # Made-up lines: each differs a little from an earlier one of its family.
    rng = np.random.default_rng(5)
    lines = ["".join(rng.choice(list("abcdefgh "), 150)) + "." for _ in range(4)]
    while len(lines) < 400:
        line = list(lines[rng.integers(len(lines))])
        line[rng.integers(len(line) - 1)] = "XYZ"[rng.integers(3)]
        lines.append("".join(line))
    lines = sorted(set(lines))
    shingles = [{x[i : i + 9] for i in range(len(x) - 8)} for x in lines]
    near = {(i, j) for i, x in enumerate(shingles) for j, y in enumerate(shingles) if len(x & y) >= 0.8 * len(x | y)}
    want = least_reachable(range(len(lines)), lambda i, j: (i, j) in near)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect() if r["kept"]} == set(want.values())


def test_near_lines_of_any_length_share_a_band(spark):
    # Made-up lines: pairs with a similarity of 0.8 or little more.
    rng = np.random.default_rng(8)
    pairs = []
    for length in [18, 30, 60, 120, 300] * 60:
        line = "".join(rng.choice(list("abcdefghijklmnop "), length))
        pairs.append((line, line + "".join(rng.choice(list("QRSTUV"), (length - 8) // 4))))
    lines = spark.createDataFrame(list(enumerate(x for pair in pairs for x in pair)), "number long, line string")
    bands = {r["number"]: set(r["all"]) for r in line_dedup.banded(lines).groupBy("number").agg(F.collect_list("bucket").alias("all")).collect()}
    assert sum(bool(bands[2 * i] & bands[2 * i + 1]) for i in range(len(pairs))) >= 0.99 * len(pairs)


def test_lines_that_share_many_bands_meet_once(spark):
    # Made-up lines: two nearly equal ones and one of its own.
    line = "the quick brown fox jumps over the lazy dog and runs far into the dark green forest"
    lines = spark.createDataFrame([(1, line), (2, f"{line}!"), (3, line[::-1])], "number long, line string")
    found = line_dedup.shared_buckets(line_dedup.banded(lines)).collect()
    assert sorted((r["number"], r["met"]) for r in found) == [(1, 2), (2, 2)] and len({r["bucket"] for r in found}) == 1


def test_texts_of_lines_far_apart_are_not_compared(spark, tmp_path):
    # Made-up lines: one family whose members are alike, but not near each other.
    rng = np.random.default_rng(4)
    first = list(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 400))
    lines = []
    for _ in range(150):
        line = first.copy()
        for place in rng.choice(40, 9, replace=False) * 10:
            line[place] = chr(rng.integers(0x41, 0x5B))
        lines.append("".join(line) + ".")
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        gone = {r["doc_id"] for r in line_dedup.repeated_lines(docs).where("NOT kept").collect()}
    finally:
        spark.sparkContext.setCheckpointDir(before)
    shingles = [{x[i : i + 9] for i in range(len(x) - 8)} for x in lines]
    want = least_reachable(range(len(lines)), lambda i, j: len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]))
    assert gone == {i for i, group in want.items() if group != i}
    compared = sum(spark.read.parquet(str(f)).count() for f in tmp_path.rglob("compared-lines-*"))
    assert compared < 5 * len(lines)


def test_sketches_differ_no_more_than_lines(spark):
    # Made-up lines with repeated shingles.
    rng = np.random.default_rng(6)
    lines = ["".join(rng.choice(["the green forest ", "a lazy dog ", "runs far "], 20)) for _ in range(12)]
    found = line_dedup.sketched(spark.createDataFrame(list(enumerate(lines)), "number long, line string")).collect()
    shingles = {i: {x[j : j + 9] for j in range(len(x) - 8)} for i, x in enumerate(lines)}
    assert {r["number"]: r["size"] for r in found} == {i: len(x) for i, x in shingles.items()}
    for x in found:
        for y in found:
            bits = sum(((x[f"w{k}"] ^ y[f"w{k}"]) & (2**64 - 1)).bit_count() for k in range(line_dedup.WORDS))
            assert bits <= len(shingles[x["number"]] ^ shingles[y["number"]])


def test_single_lines_are_not_stored(spark, tmp_path):
    # Made-up lines: random ones, and two that are nearly equal.
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 1000)) + "." for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate([*lines, lines[7] + "!"])), "doc_id long, text string")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        gone = [r["doc_id"] for r in line_dedup.repeated_lines(docs).where("NOT kept").collect()]
    finally:
        spark.sparkContext.setCheckpointDir(before)
    assert gone == [3000]
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 0.2 * sum(map(len, lines))


def test_segmentations_decode_to_the_text(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segmentations.sampled_segmentations(docs, model, k=3, alpha=0.3)
    rows = segmentations.decoded(found, model).collect()
    assert all(r["exact"] and r["text"] == texts[r["doc_id"]] for r in rows)
    drawn = Counter((r["doc_id"], tuple(r["pieces"])) for r in rows)
    assert max(drawn.values()) == 1 and {i for i, _ in drawn} == set(texts)
    again = segmentations.sampled_segmentations(docs.repartition(7), model, k=3, alpha=0.3).collect()
    assert {(r["doc_id"], r["draw"], tuple(r["pieces"])) for r in rows} == {(r["doc_id"], r["draw"], tuple(r["pieces"])) for r in again}


def test_language_model_scores(docs, texts):
    got = {r["doc_id"]: r for r in language_model.scored(docs, F.col("doc_id") % 7 != 2).collect()}
    tokens = {i: [*t.encode().translate(language_model.LOWER_BYTES).split(), b""] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    model = language_model.Parameters(*(np.random.default_rng(1).normal(size=s) for s in [(256, 24)] * 3 + [256]))
    assert np.allclose((10 ** model.log10_probabilities(np.arange(9))).sum(axis=1), 1)


def test_training_sees_every_trigram():
    shape = (language_model.UNITS, language_model.DIMENSIONS)
    start = language_model.Parameters(*(np.random.default_rng(2).normal(size=s) for s in [shape] * 3 + [shape[:1]]))
    contexts = np.arange(1, 200)
    n = np.where(contexts == 1, 10**9, 1)
    share = np.full(shape[0], 1 / shape[0])
    better = language_model._improved(start, contexts * language_model.UNITS**2 + 5, n, share, 0)
    assert (better.first[contexts] != start.first[contexts]).any(axis=1).all()


def test_other_columns_may_have_any_name(spark):
    # Made-up texts with a line in common.
    text = "the quick brown fox jumps over the lazy dog"
    names = ["_id", "_gone", "_found", "doc", "found", "gone", "id", "key", "lines"]
    rows = [(1, f"{text}\nfirst", "en", *names), (2, f"{text}\nsecond", "en", *names), (3, None, "en", *names)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(f'{n} string' for n in names)}")
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {tuple(r) for r in cleaned.collect()} == {rows[0], (2, "second", *rows[1][2:]), rows[2]}
    known = language_id.identified_documents(docs, min_score=0.0)
    assert known.columns == docs.columns
    assert {tuple(r) for r in known.collect()} == set(rows[:2])


def test_languages_are_identified_once(docs, capsys):
    language_id.identified_documents(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_tables(docs):
    none = docs.where("false")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for found in (
        exact_dedup.exact_duplicates(none), mixing.fair_mix(none), simhash.simhash_groups(none), repeated_text.without_repeats(none),
        line_dedup.repeated_lines(none), segmentations.sampled_segmentations(none, model), language_id.identified_documents(none),
        language_model.scored(none, F.lit(True)),
    ):
        assert found.count() == 0
