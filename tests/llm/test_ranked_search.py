"""Ranked search against scoring every document in plain Python, on small made-up texts."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from starforge.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_brute_force(documents, items, k):
    counts = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in documents]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_all, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = collections.Counter(term for _, c in counts for term in c)
    queries = collections.defaultdict(list)
    for item_id, text in set(items):
        queries[item_id] += terms_of(text)
    out = {}
    for item_id, terms in queries.items():
        scored = []
        for doc_id, c in counts:
            m = 100 - 25 + 25 * c.total() * n_all // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out |= {(item_id, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up_tables():
    rng = random.Random(11)
    words = [f"{c}{i}" for c in ("w", "É", "漢") for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))) for i in range(300)]
    documents += [(1000 + i, documents[7][1]) for i in range(50)]      # one text in many documents
    documents += [(5000, None), (5001, ""), (5002, "!?"), (None, documents[7][1]), (5003, "w0 " * 50_000), (5004, documents[9][1].upper() + "."), (5004, documents[9][1])]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 30)))) for i in range(12)]
    items += [(20, documents[7][1]), (20, documents[7][1]), (21, None), (22, ""), (23, "unheard-of terms"), (24, "w1 w1 w1 w2"), (24, "w3"), (None, "w5, w6")]
    return documents, items


@pytest.mark.parametrize("k, block_terms", [(20, 1 << 20), (3, 40)])
def test_search_matches_scoring_every_document(spark, monkeypatch, k, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    documents, items = made_up_tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(6).withColumns({"score": F.lit("x"), "a.b": F.lit(1)})
    got = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0)), k).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == best_by_brute_force(documents, items, k)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.withColumn("text", F.lit("")), items)):
        got = ranked_search.search(d, i)
        assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.count() == 0
