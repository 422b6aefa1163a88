"""Find passages of benchmark items in documents.

An item is cut into windows of `window` consecutive words (an item of fewer words is one
window).  A document contains a window only if it contains each of the window's shingles,
so the rarest of them is enough to look for:

1. Count how often every benchmark shingle occurs in the documents.  A window with a
   shingle that never occurs is done with; of the others the rarest shingle is kept.
2. Look for the kept shingles only, and join the places found with the windows.
3. The shingle's position in the window says where the window would begin and end; it must
   lie within the document, and its words must be the window's words.

What tasks need to know of the benchmark is a bitmap of fixed size, however large the
benchmark is; the exact joins that follow drop what the bitmap lets through in error.

Null and empty texts have no words and are never contaminated.  Repeated documents are
each reported, repeated or null item ids count once as one item.  Ties in rarity go to the
smaller shingle hash.  An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from starforge.llm.text_arrays import FOLDED_BYTES, PLAIN_WORD, slices
from starforge.llm.text_columns import map_record_batches
from starforge.llm.token_bitmaps import flagged, token_bitmap
from starforge.llm.work_tables import stored
from starforge.session import read_input

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(item_id, passage): the words of each distinct window of each item, joined by spaces."""
    words = F.regexp_extract_all(F.translate("text", ASCII_UPPER, ASCII_LOWER), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, window), " "))).alias("passage"))
            .distinct())


def passage_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """(passage, n, size, at, token): every shingle of each distinct passage, `at` words from its start."""
    def run(batches):
        for batch in batches:
            for low, high, texts in slices(batch.column(0)):
                words = texts.words(PLAIN_WORD, FOLDED_BYTES)
                first, hashes = words.shingles(shingle)
                owner = np.searchsorted(words.offsets, first, "right") - 1
                n = words.counts()[owner]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner + low)), pa.array(n, pa.int32()), pa.array(np.minimum(n, shingle), pa.int32()),
                    pa.array(first - words.offsets[owner], pa.int32()), pa.array(hashes.view(np.int64))],
                    ["passage", "n", "size", "at", "token"])

    return windows.select("passage").distinct().mapInArrow(run, "passage string, n int, size int, at int, token long")


def _sizes(shingles: DataFrame) -> list[int]:
    """The shingle sizes in use, at most `shingle` different ones."""
    return sorted(r[0] for r in shingles.select("size").distinct().collect())


def token_frequencies(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """(token, seen): how often each benchmark shingle occurs in all documents."""
    bitmap = documents.sparkSession.sparkContext.broadcast(token_bitmap(shingles))
    sizes = _sizes(shingles)

    def run(batches):
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                words = texts.words(PLAIN_WORD, FOLDED_BYTES)
                for size in sizes:
                    hashes = words.windows(size)[1]
                    token, seen = np.unique(hashes[flagged(bitmap.value, hashes)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(seen)], ["token", "seen"])

    return map_record_batches(documents.select("text"), run, _parse_datatype_string("token long, seen long")).groupBy("token").agg(F.sum("seen").alias("seen"))


def rarest_shingles(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """(passage, n, size, at, token): one shingle of each passage all of whose shingles occur."""
    rated = shingles.join(token_frequencies(documents, shingles), "token", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    rarest = F.min(F.struct("seen", "token", "at", "size", "n")).alias("r")
    return rated.groupBy("passage").agg(rarest).where("r.seen > 0").select("passage", "r.n", "r.size", "r.at", "r.token")


def marked_places(documents: DataFrame, kept: DataFrame, window: int, shingle: int) -> DataFrame:
    """(doc_id, text_key, n_words, places): where each document has a kept shingle, with the words around it.

    A shingle of fewer words than `shingle` is a whole passage, so its own words are enough; they are taken once for each slice of texts.
    """
    bitmap = documents.sparkSession.sparkContext.broadcast(token_bitmap(kept))
    sizes = _sizes(kept)
    place = pa.struct([("token", pa.int64()), ("word", pa.int32()), ("context_from", pa.int32()), ("context", pa.string())])

    def run(batches):
        for batch in batches:
            for low, high, texts in slices(batch.column(2)):
                words = texts.words(PLAIN_WORD, FOLDED_BYTES)
                found = [[] for _ in range(high - low)]
                for size in sizes:
                    first, hashes = words.windows(size)
                    hit = flagged(bitmap.value, hashes)
                    owner = np.searchsorted(words.offsets, first[hit], "right") - 1
                    whole = {}
                    for i, w, token in zip(owner, first[hit], hashes[hit].view(np.int64)):
                        a, b = (w, w + size) if size < shingle else (max(words.offsets[i], w - window + 1), min(words.offsets[i + 1], w + window))
                        context = whole.get(token) if size < shingle else None
                        if context is None:
                            context = whole[token] = b" ".join(texts.data[words.starts[k]:words.ends[k]].tobytes().lower() for k in range(a, b)).decode()
                        found[i].append({"token": int(token), "word": int(w - words.offsets[i]), "context_from": int(a - words.offsets[i]), "context": context})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                    pa.array(words.counts()), pa.array(found, pa.list_(place))], ["doc_id", "text_key", "n_words", "places"])

    found = "doc_id long, text_key long, n_words long, places array<struct<token:long,word:int,context_from:int,context:string>>"
    return map_record_batches(documents.select("doc_id", text_key().alias("text_key"), "text"), run, _parse_datatype_string(found))


def text_key() -> Column:
    """Tells documents apart that share an id; documents alike in both have the same findings."""
    return F.xxhash64("text")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """How much of each document lies in benchmark passages.

    Returns per document: doc_id, text_key, n_words, n_hit (words inside an occurrence of any
    window), items (the ids of the items found, as sorted strings).
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    kept = stored(rarest_shingles(documents, stored(passage_shingles(windows, shingle), "benchmark-shingles")), "rare-shingles")
    places = stored(marked_places(documents, kept, window, shingle), "marked-places")
    start = F.col("word") - F.col("at")
    words = F.split("context", " ")
    found = (places.select("doc_id", "text_key", "n_words", F.explode("places").alias("p")).select("doc_id", "text_key", "n_words", "p.*")
             .join(kept, "token")
             .where((start >= F.col("context_from")) & (start + F.col("n") <= F.col("n_words")))
             .where(F.array_join(F.slice(words, start - F.col("context_from") + 1, F.col("n")), " ") == F.col("passage"))
             .select("doc_id", "text_key", start.alias("start"), (start + F.col("n")).alias("end"), "passage").distinct())
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = found.select("doc_id", "text_key", "start", "end").distinct().withColumn("fresh", fresh).groupBy("doc_id", "text_key").agg(F.sum("fresh").alias("n_hit"))
    items = (found.select("doc_id", "text_key", "passage").distinct().join(windows, "passage").groupBy("doc_id", "text_key")
             .agg(F.array_sort(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("null")))).alias("items")))
    d, h, i = places.select("doc_id", "text_key", "n_words").alias("d"), hits.alias("h"), items.alias("i")
    def same(x: str) -> Column:
        return F.col("d.doc_id").eqNullSafe(F.col(f"{x}.doc_id")) & (F.col("d.text_key") == F.col(f"{x}.text_key"))
    return d.join(h, same("h"), "left").join(i, same("i"), "left").select(
        "d.doc_id", "d.text_key", "d.n_words", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("i.items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """The documents, all columns kept, that share no window with the benchmark."""
    found = find_contamination(documents, benchmark, window, shingle).where("n_hit > 0").select("doc_id", "text_key").distinct().alias("f")
    d = documents.alias("d")
    return d.join(found, F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_key")), "left_anti")


def run_benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    found = find_contamination(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
