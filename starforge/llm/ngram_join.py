"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Exact copies share one set and are one node of the search.  For the others:

1. N-grams are ordered with the rare ones first.  Two sets that are similar enough share
   one among their first few (how many follows from the similarity), so only sets that do
   so are looked at.  N-grams that come up again and again are recognised by a bitmap of
   fixed size and put last; they would bring together everything that shares a common line.
2. Under each such n-gram, every set is first compared with the one that has the fewest
   rarer n-grams before it, the least edited copy.  This joins large groups of near copies
   without forming their pairs.
3. What is left are n-grams that still hold sets of different groups.  Each is the root of a
   signature tree: its sets are leaves with a bitmap of their n-grams, the branches above
   combine the bitmaps of leaves of like size and their range of sizes.  The tree is traversed
   against itself from the branches down; a pair of branches or leaves is dropped if the bits
   and sizes leave too little room for the overlap that the similarity needs.

All pairs left in 2 and 3 are compared n-gram by n-gram.  No link between different sets
is lost, except those inside a group that other links already join.

Null and empty texts have no n-grams and link with nothing.  Repeated documents link with
each other.  Rows with a null doc_id take part, but never give a group its id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from starforge.llm.linked_groups import linked_groups
from starforge.llm.text_arrays import FOLDED_BYTES, Texts, list_column, mixed, slices
from starforge.llm.text_columns import map_record_batches
from starforge.llm.token_bitmaps import flagged, possible_members, token_bitmap
from starforge.llm.work_tables import stored
from starforge.session import read_input

#: An n-gram seen so often is put last in the order.
FREQUENT = 12
COUNTED_TOGETHER = 4_000_000
#: Bits of a set's signature, kept as 64-bit words.
SIGNATURE_WORDS = 16
#: Enough of an n-gram's bits to find those that only one document has; fewer bits are less to move.
SHORT_TOKEN = (1 << 40) - 1
#: Sets within one branch of a tree differ in size by up to this factor.
BRANCH_SPAN = 1.1
NODES = "doc_id long, text_key long, row_key long, node long, n int, first array<long>, signature array<long>"


def _sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and hash of each text's distinct n-grams, ordered by both, and the number per text."""
    words = texts.words(values=FOLDED_BYTES)
    first, hashes = words.shingles(size)
    owner = np.searchsorted(words.offsets, first, "right") - 1
    for a, b in zip(ends := np.searchsorted(owner, np.arange(len(texts) + 1)), ends[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[fresh], hashes[fresh]
    return owner, hashes, np.bincount(owner, minlength=len(texts))


def _node_ids(owner: np.ndarray, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """An id for each set that does not depend on its order."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes), dtype=np.uint64)])
    ends = np.concatenate([[0], np.cumsum(n)])
    return mixed(sums[ends[1:]] - sums[ends[:-1]] + n.astype(np.uint64)).view(np.int64)


def _first_ngrams(owner: np.ndarray, hashes: np.ndarray, last: np.ndarray, n: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first length[i] n-grams of each set i, those flagged as last behind the others."""
    place = np.empty(len(owner), np.int64)
    rare = np.bincount(owner[~last], minlength=len(n))
    for flags, count, behind in ((~last, rare, 0), (last, n - rare, rare)):
        begin = np.cumsum(count) - count
        own = owner[flags]
        place[flags] = np.arange(len(own)) - begin[own] + (behind[own] if count is not rare else 0)
    chosen = place < length[owner]
    out = np.empty(length.sum(), np.uint64)
    out[(np.cumsum(length) - length)[owner[chosen]] + place[chosen]] = hashes[chosen]
    return out


def frequent_ngrams(documents: DataFrame, size: int) -> DataFrame:
    """(token) of n-grams that at least FREQUENT documents share, counted where COUNTED_TOGETHER n-grams repeat them."""
    def repeated(hashes):
        token, seen = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(token[seen > 1].view(np.int64)), pa.array(seen[seen > 1])], ["token", "seen"])

    def run(batches):
        hashes = []
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                hashes.append(_sets(texts, size)[1])
                if sum(map(len, hashes)) >= COUNTED_TOGETHER:
                    yield repeated(hashes)
                    hashes = []
        if hashes:
            yield repeated(hashes)

    return (map_record_batches(documents.select("text"), run, _parse_datatype_string("token long, seen long"))
            .groupBy("token").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= FREQUENT))


def document_nodes(documents: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """(doc_id, text_key, row_key, node, n, first, signature) of each document: its set's id and size, the n-grams to look under, a bitmap."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        for batch in batches:
            for low, high, texts in slices(batch.column(3)):
                owner, hashes, n = _sets(texts, size)
                node = _node_ids(owner, hashes, n)
                signature = np.zeros((high - low, SIGNATURE_WORDS * 64), bool)
                signature[owner, (hashes >> np.uint64(32)).astype(np.int64) % (SIGNATURE_WORDS * 64)] = True
                signature = np.packbits(signature, axis=1).view(np.int64)
                last = flagged(frequent.value, hashes)
                length = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
                kept = _first_ngrams(owner, hashes, last, n, length)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(low, high - low) for i in range(3)), pa.array(node, mask=n == 0), pa.array(n, pa.int32()),
                    list_column(np.concatenate([[0], np.cumsum(length)]), pa.array(kept.view(np.int64))),
                    list_column(np.arange(len(n) + 1) * SIGNATURE_WORDS, pa.array(signature.reshape(-1)))], ["doc_id", "text_key", "row_key", "node", "n", "first", "signature"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(run, NODES)


def node_sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, ngrams) of the nodes given by the key of one of their rows, and of a few more."""
    wanted = documents.sparkSession.sparkContext.broadcast(token_bitmap(nodes, "row_key"))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(flagged(wanted.value, batch.column(0).to_numpy().view(np.uint64))))
            for _, _, texts in slices(batch.column(1)):
                owner, hashes, n = _sets(texts, size)
                sets = list_column(np.concatenate([[0], np.cumsum(n)]), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_node_ids(owner, hashes, n)), sets], ["node", "ngrams"])

    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(run, "node long, ngrams array<long>")


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """How many n-grams sets of sizes a and b must share."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent))


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and the n-grams behind the first common one leave room for the overlap."""
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    return F.least(x - F.col(f"{a}.at"), y - F.col(f"{b}.at")) >= least_overlap(x, y, percent)


def room_in_bits(a: str, b: str, percent: int) -> Column:
    """The same by signatures: each bit that only one of them has is an n-gram that the other lacks."""
    only_a, only_b = (sum(F.bit_count(F.col(f"{p}.signature")[i].bitwiseAND(F.bitwise_not(F.col(f"{q}.signature")[i]))) for i in range(SIGNATURE_WORDS)) for p, q in ((a, b), (b, a)))
    return F.least(F.col(f"{a}.n") - only_a, F.col(f"{b}.n") - only_b) >= least_overlap(F.col(f"{a}.n"), F.col(f"{b}.n"), percent)


def enough_in_common(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """(low, high) of pairs that have enough of their first n-grams in common; pairs also has both sizes.

    Of the two sets, take the one whose first n-grams end earlier in the common order.  Those of
    them that the other set does not have among its own first ones, it does not have at all.
    """
    entries = shared.select("token", "node")
    common = (pairs.join(entries.alias("x"), F.col("low") == F.col("x.node"))
              .join(entries.alias("y"), (F.col("high") == F.col("y.node")) & (F.col("x.token") == F.col("y.token")))
              .groupBy("low", "high", "n_low", "n_high").agg(F.count("*").alias("common")))
    behind = F.ceil(F.lit(percent) * F.greatest("n_low", "n_high") / F.lit(100)) - 1
    return common.where(F.col("common") + behind >= least_overlap(F.col("n_low"), F.col("n_high"), percent)).select("low", "high")


def verified_links(documents: DataFrame, nodes: DataFrame, shared: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """(low, high) of the pairs that are similar enough: by their signatures, their first n-grams, and then all n-grams."""
    signed = nodes.select("node", "n", "signature")
    likely = (pairs.select("low", "high").distinct().join(signed.alias("a"), F.col("low") == F.col("a.node")).join(signed.alias("b"), F.col("high") == F.col("b.node"))
              .where(room_in_bits("a", "b", percent)).select("low", "high", F.col("a.n").alias("n_low"), F.col("b.n").alias("n_high")))
    likely = stored(enough_in_common(likely, shared, percent), "likely-pairs")
    wanted = nodes.join(likely.select(F.explode(F.array("low", "high")).alias("node")).distinct(), "node", "left_semi")
    sets = stored(node_sets(documents, wanted, size), "ngram-sets")
    both = F.size(F.array_intersect("a.ngrams", "b.ngrams"))
    return (likely.join(sets.alias("a"), F.col("low") == F.col("a.node")).join(sets.alias("b"), F.col("high") == F.col("b.node"))
            .where(100 * both >= percent * (F.size("a.ngrams") + F.size("b.ngrams") - both)).select("low", "high").distinct())


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]


def _open_pairs(branches: DataFrame, room: Callable[[str, str], Column], percent: int) -> DataFrame:
    """(token, band_a, band_b) of a tree's branches whose leaves may link across groups."""
    least = least_overlap(F.col("a.n_min"), F.col("b.n_min"), percent)
    return (branches.alias("a").join(branches.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("a.band") <= F.col("b.band"))
                                     & (100 * F.col("a.n_max") >= percent * F.col("b.n_min")))
            .where((F.least("a.root_min", "b.root_min") != F.greatest("a.root_max", "b.root_max")) & (room("a", "b") >= least))
            .select("a.token", F.col("a.band").alias("band_a"), F.col("b.band").alias("band_b")))


def _branches(leaves: DataFrame, *combined: Column) -> DataFrame:
    ranges = [f(c).alias(f"{c}_{name}") for c in ("n", "root") for name, f in (("min", F.min), ("max", F.max))]
    return leaves.groupBy("token", "band").agg(*ranges, *combined)


def tree_pairs(leaves: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(low, high): leaves of one token but different groups that a traversal of the token's tree leaves over.

    leaves: token, at, node, n, root (the node's group so far); nodes has the signatures.  The
    first descent goes by the branches' sizes alone, so that only leaves of branches it leaves
    open need their signatures.
    """
    leaves = leaves.withColumn("band", F.floor(F.log("n") / float(np.log(BRANCH_SPAN))).cast("int"))
    by_size = _open_pairs(_branches(leaves, F.max(F.col("n") - F.col("at")).alias("left")), lambda a, b: F.least(f"{a}.left", f"{b}.left"), percent)
    still_open = by_size.select("token", F.explode(F.array("band_a", "band_b")).alias("band")).distinct()
    leaves = stored(leaves.join(still_open, ["token", "band"], "left_semi").join(nodes.select("node", "signature"), "node"), "signature-leaves")

    bits = [F.bit_or(F.col("signature")[i]).alias(f"s{i}") for i in range(SIGNATURE_WORDS)]
    spare = F.col("n") - sum(F.bit_count(F.col("signature")[i]) for i in range(SIGNATURE_WORDS))
    def common(a: str, b: str) -> Column:
        return sum(F.bit_count(F.col(f"{a}.s{i}").bitwiseAND(F.col(f"{b}.s{i}"))) for i in range(SIGNATURE_WORDS)) + F.greatest(f"{a}.spare", f"{b}.spare")
    by_bits = _open_pairs(_branches(leaves, F.max(spare).alias("spare"), *bits), common, percent)
    x = leaves.join(by_bits.withColumnRenamed("band_a", "band"), ["token", "band"]).alias("x")
    return (x.join(leaves.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.band_b") == F.col("y.band")) & (F.col("x.root") != F.col("y.root"))
                   & may_link("x", "y", percent) & room_in_bits("x", "y", percent))
            .select(*_pair("x.node", "y.node")).distinct())


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, root, component_id) of each document.

    root is the same for all documents of a group and null without n-grams; component_id is the
    smallest doc_id that links reach.

    Documents link if the n-grams of `size` words that both have are at least `percent` percent of those that either has.
    """
    frequent = token_bitmap(frequent_ngrams(documents, size))
    found = stored(document_nodes(documents, frequent, size, percent), "ngram-nodes")
    nodes = stored(found.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.first("signature").alias("signature")), "ngram-nodes")
    entries = found.select("node", "n", F.posexplode("first").alias("at", "token")).withColumn("short", F.col("token").bitwiseAND(SHORT_TOKEN))
    again = entries.groupBy("short").agg(F.count("*").alias("times")).where("times > 1")
    entries = stored(possible_members(entries, again, "short").drop("short"), "repeated-ngrams")
    pivots = (entries.groupBy("token").agg(F.min(F.struct("at", "n", "node")).alias("pivot"), F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low != high").select("token", "pivot"))
    shared = stored(entries.join(pivots, "token").dropDuplicates(["token", "node"]), "shared-ngrams")
    to_pivot = shared.where("node != pivot.node").alias("x").where(may_link("x", "x.pivot", percent)).select(*_pair("x.node", "x.pivot.node"))
    links = stored(verified_links(documents, nodes, shared, to_pivot, size, percent), "ngram-links")
    groups = linked_groups(links)
    rooted = shared.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("pivot")
    mixed_tokens = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("token")
    leaves = rooted.join(mixed_tokens, "token", "left_semi")
    more = verified_links(documents, nodes, shared, tree_pairs(leaves, nodes, percent), size, percent)
    groups = linked_groups(groups.where("node != root").select(F.col("root").alias("low"), F.col("node").alias("high")).unionByName(more))
    members = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = members.join(members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("node", "root", "component_id")
    return (found.select("doc_id", "text_key", "node", F.col("n").cast("long").alias("n_shingles")).join(names, "node", "left")
            .select("doc_id", "text_key", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, less all but one of each group: the one with the smallest doc_id, then text key.

    A null doc_id comes last.  Documents without n-grams all stay.
    """
    last = F.lit((1 << 63) - 1)
    groups = similar_groups(documents, size, percent).select("root", F.coalesce("doc_id", last).alias("_id"), F.col("text_key").alias("_text_key"))
    kept = stored(groups.where("root is not null").groupBy("root").agg(F.min(F.struct("_id", "_text_key")).alias("k")).select("k.*"), "kept-documents")
    keyed = documents.withColumns({"_id": F.coalesce("doc_id", last), "_text_key": F.xxhash64("text")})
    blank = keyed.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return keyed.join(kept, ["_id", "_text_key"], "left_semi").dropDuplicates(["_id", "_text_key"]).unionByName(blank).drop("_id", "_text_key")


def run_ngram_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return similar_groups(read_input(spark, sf_dir, "documents"), size=4, percent=85).select("doc_id", "n_shingles", "component_id")
