"""Exact copies against a plain grouping of small made-up texts."""

import collections
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import exact_copies, group_joins


def expected(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return collections.Counter(out)


def test_copies_match_a_plain_grouping(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("abcdefgh") * rng.randrange(1, 9)) for i in range(300)]
    rows += [(300 + i, "the same text in very many documents") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " "), (None, "a"), (None, "without an id"), (1003, "é" * 200_000), (1004, "é" * 200_000), (1004, "é" * 200_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).withColumns({"quotient": F.lit("x"), "a.b": F.lit(1), "kept": F.lit(2)})
    got = exact_copies.find_exact_copies(documents)
    assert collections.Counter(tuple(r) for r in got.collect()) == expected(rows)
    left = exact_copies.without_exact_copies(documents)
    assert left.columns == documents.columns
    texts = [r.text or "" for r in left.where("doc_id is not null").select("text").collect()]
    assert len(texts) == len(set(texts)) + 1     # one document was delivered twice
    assert set(texts) | {"without an id"} == {t or "" for _, t in rows}


def test_no_documents_give_no_rows(spark):
    assert exact_copies.find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merged_filters_count_every_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FILTER_LENGTH", 50)
    rng = np.random.default_rng(1)
    values = rng.integers(-2**63, 2**63, 300)
    values = np.concatenate([values, values[:100], values[:30], [-1, -1, 0, 0, 2**63 - 1, -2**63]])
    fingerprints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long").repartition(5)
    counts = collections.Counter(values.tolist())
    for bits in (1, 5):
        merged = exact_copies.merge_filters(exact_copies.partition_filters(fingerprints, bits))
        rows = merged.collect()
        assert len({r.quotient for r in rows}) == len(rows)
        found = {(r.quotient << (64 - bits) | x): n for r in rows for x, n in zip(r.remainders, r.counts)}
        assert found == {v % 2**64: n for v, n in counts.items()}
        repeated = [r.fingerprint for r in exact_copies.repeated_fingerprints(merged, bits).collect()]
        assert sorted(repeated) == sorted(v for v, n in counts.items() if n > 1)


def test_heavy_and_light_groups_are_joined_alike(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1500, 0).when(F.col("id") < 2990, F.col("id")).alias("key"), "id")
    groups = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n")).where("key % 2 = 0")
    got = group_joins.join_group_values(rows, groups, "key", "n", "left")
    assert got.count() == 3000
    assert got.where("n = 1500").count() == 1500 and got.where("n is null").count() == 755
