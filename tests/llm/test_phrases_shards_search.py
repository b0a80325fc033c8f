"""Collocations, shards and lexical search against plain Python on small tables with odd rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from monitrail.llm import lexical_search, phrases, shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, shard int, query string, words int, _spread int"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Some documents, made-up odd ones, and columns named like those that operators make."""
    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).orderBy("doc_id").limit(120).collect()
    rows = [(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x", 1, "q", 2, 3) for r in real]
    odd = [None, "", " \t\n.,", "one", "a b a b a b. " * 9, "Red  Fox\tran; red fox RAN\n" * 8, "Ж▁ 𝒳 \x00 É é" * 12, "spam " * 3000, "x" * 90_000]
    rows += [(1000 + i, t, None, None, None, None, None, None, None, None) for i, t in enumerate(odd)]
    rows += [(2000 + r[0], *r[1:]) for r in rows[:9]] + rows[:3]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, max_words, min_count, top):
    counts = defaultdict(Counter)
    for row in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(row["text"])):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, max_words + 1):
                counts[row["lang"] or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = []
        frequent = {p.count(" ") + 1: [] for p in f}
        for p, a in f.items():
            if a >= min_count:
                frequent[p.count(" ") + 1].append(p)
        covered = Counter()
        for size in range(3, max_words + 1):
            for p in frequent.get(size, []):
                words = p.split(" ")
                for n in range(2, size):
                    for i in range(size - n + 1):
                        part = " ".join(words[i : i + n])
                        covered[part] = max(covered[part], f[p])
        for size in range(2, max_words + 1):
            for p in frequent.get(size, []):
                a, words = f[p], p.split(" ")
                sides = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, size)]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
                if 100 * covered[p] < 50 * a:
                    found.append((-score, -a, p.encode(), p, a, l, r, sum(c for w, c in f.items() if " " not in w), score))
        for rank, row in enumerate(sorted(found)[:top], 1):
            yield (lang, rank, *row[3:])


@pytest.mark.parametrize("max_words, min_count, top", [(3, 10, 2000), (4, 3, 40), (2, 2, 5)])
def test_collocations(docs, max_words, min_count, top):
    got = phrases.collocations(docs, max_words=max_words, min_count=min_count, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = list(plain_collocations(docs.collect(), max_words, min_count, top))
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == sorted(want)


def test_collocations_do_not_depend_on_the_size_of_bitmaps(docs, monkeypatch):
    want = sorted(map(tuple, phrases.collocations(docs, min_count=2).collect()))
    monkeypatch.setattr(phrases, "BITMAP_BITS", 32768)
    many = docs.sparkSession.range(20_000).select(F.concat(F.lit("w"), "id").alias("phrase"))
    assert len(phrases.likely_phrases(many)) > 1
    monkeypatch.setattr(phrases, "likely_phrases", lambda found, make=phrases.likely_phrases: make(found.select("phrase").unionByName(many)))
    assert sorted(map(tuple, phrases.collocations(docs, min_count=2).collect())) == want


def test_collocations_with_large_counts(spark):
    # 20 billion copies of one pair of words, given as a dictionary, so that products pass 64 bits.
    many = 20_000_000_000
    found = phrases.frequent_phrases(spark.createDataFrame([("en", b"new york", 2, many)], "lang string, chunk binary, own int, times long"), 2, 10)
    row = found.where("words = 2").select((phrases._big("a") * phrases._big("a") * 1_000_000).cast("string")).first()
    assert int(row[0]) == many * many * 1_000_000


def test_shards(docs, tmp_out):
    rows = docs.collect()
    for seed, bucket_bytes in ((7, 20_000), (8, 10**9)):
        written = shards.write_shards(docs, f"{tmp_out}/{seed}", shards=4, seed=seed, bucket_bytes=bucket_bytes)
        got = written.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), "*").collect()
        assert Counter(r["doc"] for r in got) == Counter(rows)
        sizes = Counter(r["shard"] for r in got)
        assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
        assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
        for one, other in zip(got, got[1:]):
            assert one["file"] != other["file"] or one["slot"] + 1 == other["slot"]
        again = shards.write_shards(docs.repartition(5), f"{tmp_out}/{seed}-again", shards=4, seed=seed, bucket_bytes=bucket_bytes)
        order = sorted((r["shard"], r["slot"], r["doc"]["doc_id"]) for r in got)
        assert sorted(map(tuple, again.select("shard", "slot", "doc.doc_id").collect())) == order
        neighbours = sum(abs(a[2] - b[2]) == 1 for a, b in zip(order, order[1:]))
        assert neighbours < len(order) / 5


def test_ranked_documents(spark, docs, monkeypatch):
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    # Made-up queries: parts of documents, a repeated id, unknown words, nothing at all.
    asked = [(i, t[:150]) for i, t in texts[::7]] + [(9000, "red fox"), (9000, "SPAM é"), (9001, "zzzz"), (9002, None), (None, "fox that the ran")]
    queries = spark.createDataFrame([(*q, 1) for q in asked], "item_id long, text string, score int")
    pattern = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
    counted = [(i, Counter(re.findall(pattern, lowered(t)))) for i, t in texts]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    want = set()
    for item in {i for i, _ in asked}:
        wanted = {t for i, text in asked if i == item for t in re.findall(pattern, lowered(text))}
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * total // length
            weigh = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            scores += [(-score, i)] if score > 0 else []
        want |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:50], 1)}
    for at_once in (lexical_search.TERMS_AT_ONCE, 100):
        monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
        got = lexical_search.ranked_documents(docs, queries)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in got.collect()} == want


def test_shared_sums_share_terms_of_queries():
    sums = lexical_search.SharedSums([{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, set()])
    assert [len(parts) for parts in sums.parts] == [2, 2, 2, 0] and len(sums.pairs) == 1


def test_empty_tables(docs, tmp_out):
    none = docs.where("false")
    queries = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert phrases.collocations(none).isEmpty()
    assert shards.write_shards(none, f"{tmp_out}/none").isEmpty()
    assert lexical_search.ranked_documents(none, queries).isEmpty()
    assert lexical_search.ranked_documents(docs, queries.where("false")).isEmpty()


def test_digest_of_shards(spark, data_dir):
    from monitrail.llm.jobs import sharded_documents

    root = os.path.join(data_dir, "sf0.001")
    rows = {r["doc_id"]: r for r in sharded_documents(spark, root).collect()}
    for doc in spark.read.parquet(f"{root}/documents.parquet").collect():
        data = (doc["text"] or "").encode()
        assert (rows[doc["doc_id"]]["size"], rows[doc["doc_id"]]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
