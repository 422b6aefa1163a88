"""Rank documents for query texts by their weighted common terms, pruning by vector length.

A document is a vector with one number, its impact, for each query term in it, and its score
for an item is the product with the item's term counts.  All these numbers are integers.

1. One pass over the texts keeps the query terms of each document and how often they occur.
   It gives all counts that the weights rest on.
2. The impact vectors are stored in the order of their length, longest first, so every batch
   read later is a bucket of about equally long vectors.
3. The longest vectors are searched first.  Their best scores are thresholds for the rest.
4. A product is at most the product of both lengths.  Buckets in which no vector is long
   enough for any item are not read, others are skipped for those items that they are too short for.
5. Inside a bucket an item's heaviest terms are added up first, and what its other terms can
   add at most is bounded by the lengths that are left.  Only documents that can still reach
   the threshold are scored in full.

Items are handled in blocks, so tasks get a bounded number of query terms at a time; each
block takes one pass over the texts.

Null and empty texts have no terms: such documents count for nothing and such items have no
results.  Repeated item rows count once, and the texts of rows that share an id are one item.
Equal scores are ranked by document id; documents without an id count but are not ranked,
rows that share an id are ranked each.  Other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, _parse_datatype_string

from starforge.llm.text_arrays import FOLDED_BYTES, PLAIN_WORD, gathered, slices
from starforge.llm.text_columns import map_record_batches
from starforge.llm.work_tables import stored
from starforge.session import read_input

#: Different terms of the items in a block, about.
BLOCK_TERMS = 1 << 20
#: The share of vectors, the longest ones, that thresholds are taken from.
FIRST_SHARE = 0.02
#: Bounds are computed in floating point; this makes up for rounding.
SLACK = 1 + 1e-9


class Item(NamedTuple):
    """Terms (places in the vocabulary), heaviest first, with their counts; the first n_heavy hold half of the weight."""

    terms: np.ndarray
    times: np.ndarray
    n_heavy: int
    norm: float
    rest_norm: float


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times): the 64-bit hashes of each item's terms."""
    def run(batches):
        for batch in batches:
            for low, high, texts in slices(batch.column(1)):
                words = texts.words(PLAIN_WORD, FOLDED_BYTES)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.owners() + low)), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    rows = items.select("item_id", "text").distinct()
    terms = map_record_batches(rows, run, StructType([rows.schema["item_id"], *_parse_datatype_string("term long")]))
    return terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def documents_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times) of each document with a term: n of all terms, and which of the sorted vocabulary it has how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        for batch in batches:
            for low, high, texts in slices(batch.column(1)):
                words = texts.words(PLAIN_WORD, FOLDED_BYTES)
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = known[place] == words.hashes
                entries, times = np.unique(words.owners()[hit] * len(known) + place[hit], return_counts=True)
                filled = np.flatnonzero(words.counts())
                offsets = pa.array(np.searchsorted(entries // len(known), np.append(filled, len(texts))), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (entries % len(known), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(filled + low)), pa.array(words.counts()[filled]), *lists], ["doc_id", "n", "terms", "times"])

    return map_record_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, _parse_datatype_string("doc_id long, n long, terms array<int>, times array<int>"))


def term_weights(n_documents: int, frequencies: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequencies + 1))).astype(np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_documents: int, n_terms: int) -> DataFrame:
    """(doc_id, length, terms, impacts): what each term adds to the document's score for an item that has it once."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            terms, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            m = 75 + 25 * batch.column(1).to_numpy() * n_documents // n_terms
            impacts = shared.value[terms] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(m, sizes)))
            length = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), impacts.astype(float) ** 2, len(sizes)))
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), batch.column(2), pa.ListArray.from_arrays(offsets, pa.array(impacts))],
                                             ["doc_id", "length", "terms", "impacts"])

    return map_record_batches(counted, run, _parse_datatype_string("doc_id long, length double, terms array<int>, impacts array<long>"))


class Bucket:
    """Impact vectors of a batch, by term."""

    def __init__(self, batch: pa.RecordBatch, n_vocabulary: int):
        self.doc_ids, self.lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        terms = batch.column(2).flatten().to_numpy()
        self.order = np.argsort(terms, kind="stable")
        self.starts = np.searchsorted(terms[self.order], np.arange(n_vocabulary + 1))
        self.owner = np.repeat(np.arange(len(self.doc_ids)), np.diff(batch.column(2).offsets.to_numpy()))
        self.impacts = batch.column(3).flatten().to_numpy()

    def _parts(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, impact and item's count for each occurrence of the terms."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        entries = gathered(self.order, self.starts[terms], sizes)[0]
        return self.owner[entries], self.impacts[entries], np.repeat(times, sizes)

    def search(self, item: Item, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that score `least` or more, and perhaps of some that score less."""
        n = len(self.doc_ids)
        owner, impacts, times = self._parts(item.terms[:item.n_heavy], item.times[:item.n_heavy])
        heavy = np.bincount(owner, impacts * times, n)
        left = np.sqrt(np.maximum(self.lengths ** 2 * SLACK - np.bincount(owner, impacts.astype(float) ** 2, n), 0))
        possible = (heavy + item.rest_norm * left) * SLACK >= least
        owner, impacts, times = self._parts(item.terms, item.times)
        kept = possible[owner]
        scores = np.zeros(n, np.int64)
        np.add.at(scores, owner[kept], impacts[kept] * times[kept])
        found = np.flatnonzero(scores >= least)
        return scores[found], self.doc_ids[found]


def best_of_buckets(vectors: DataFrame, items: list[Item], n_vocabulary: int, least: np.ndarray, k: int) -> DataFrame:
    """(item, doc_id, score): each task's k best documents for each item, as far as they score `least` of the item or more."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, least))

    def run(batches):
        items, least = shared.value
        least, norms = least.copy(), np.array([item.norm for item in items])
        best = {}
        for batch in batches:
            if not len(batch):
                continue
            bucket = Bucket(batch, n_vocabulary)
            for i in np.flatnonzero(norms * bucket.lengths.max() * SLACK >= least):
                scores, ids = bucket.search(items[i], least[i])
                if len(ids):
                    if i in best:
                        scores, ids = np.concatenate([best[i][0], scores]), np.concatenate([best[i][1], ids])
                    top = np.lexsort((ids, -scores))[:k]
                    best[i] = scores[top], ids[top]
                    if len(top) == k:
                        least[i] = max(least[i], scores[top[-1]])
        for i, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return map_record_batches(vectors, run, _parse_datatype_string("item int, doc_id long, score long"))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Each item's k best documents with their rank."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _items(rows: list, vocabulary: np.ndarray, weights: np.ndarray) -> dict:
    """item_id -> Item, for collected (item_id, term, times)."""
    grouped = {}
    for item_id, term, times in rows:
        grouped.setdefault(item_id, []).append((term, times))
    out = {}
    for item_id, pairs in grouped.items():
        hashes, times = np.array(pairs, np.int64).T
        terms = np.searchsorted(vocabulary, hashes.view(np.uint64))
        order = np.argsort(-weights[terms] * times, kind="stable")
        terms, times = terms[order], times[order]
        share = np.cumsum(weights[terms] * times)
        heavy = int(np.searchsorted(share, share[-1] / 2)) + 1
        out[item_id] = Item(terms, times, heavy, float(np.sqrt((times ** 2).sum())), float(np.sqrt((times[heavy:] ** 2).sum())))
    return out


def _search_block(documents: DataFrame, terms: DataFrame, k: int) -> DataFrame | None:
    """(item_id, rank, doc_id, score) for the items of one block; None if there is nothing to find."""
    spark, rows = documents.sparkSession, [tuple(r) for r in terms.collect()]
    vocabulary = np.unique(np.array([term for _, term, _ in rows], np.int64).view(np.uint64))
    if not rows:
        return None
    counted = stored(documents_terms(documents, vocabulary), "query-terms")
    n_documents, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_documents:
        return None
    frequencies = np.zeros(len(vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = n
    weights = term_weights(n_documents, frequencies)
    by_id = _items(rows, vocabulary, weights)
    items = list(by_id.values())
    longest = [F.desc("length"), F.asc("doc_id")]
    vectors = impact_vectors(counted.where("doc_id is not null and size(terms) > 0"), weights, n_documents, n_terms)
    vectors = stored(vectors.repartitionByRange(*longest).sortWithinPartitions(*longest), "impact-vectors")
    cut = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    least = np.ones(len(items), np.int64)
    first = stored(ranked(best_of_buckets(vectors.where(F.col("length") >= cut), items, len(vocabulary), least, k), k), "longest-documents")
    for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
        least[item] = max(score, 1)
    shortest = float(min(score / (item.norm * SLACK) for score, item in zip(least, items)))
    rest = best_of_buckets(vectors.where((F.col("length") < cut) & (F.col("length") >= shortest)), items, len(vocabulary), least, k)
    ids = spark.createDataFrame(list(enumerate(by_id)), StructType([StructField("item", IntegerType()), terms.schema["item_id"]]))
    return ranked(first.drop("rank").unionByName(rest), k).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest score above 0 for each item."""
    terms = stored(item_terms(items), "item-terms")
    n_blocks = terms.count() // BLOCK_TERMS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    found = [_search_block(documents, terms.where(block == i), k) for i in range(n_blocks)]
    out = documents.sparkSession.createDataFrame([], StructType([terms.schema["item_id"], *_parse_datatype_string("rank int, doc_id long, score long")]))
    for part in found:
        if part is not None:
            out = out.unionByName(part)
    return out


def run_ranked_search(spark, sf_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return search(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
