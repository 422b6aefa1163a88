"""Find documents with the same text, by counting quotient filters of their fingerprints.

1. Each partition builds a counting quotient filter: its distinct fingerprints in order, cut
   into a quotient and a remainder, with the number of texts behind each.
2. The filters of all partitions are merged, quotient by quotient, by their sorted remainders.
   Nothing is lost in that, so a count of one proves that a text has no copy.
3. Texts whose fingerprint has a higher count are compared byte by byte: they are grouped by
   the text itself, within each task first, so a text with very many copies is sent once by
   each task.

Of equal texts the row with the largest id stays.  A null text counts as an empty one, and
texts of any length are compared whole.  Rows that share both text and id are one document
delivered twice: each is reported, and all of them stay or go.  A null id is smaller than any
other.  No documents give no rows; columns other than id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from starforge.llm.group_joins import join_group_values
from starforge.llm.text_columns import map_record_batches
from starforge.llm.token_bitmaps import possible_members
from starforge.llm.work_tables import stored
from starforge.session import read_input

#: Fingerprints that share a quotient, on average, once all filters are merged.
RUN_LENGTH = 1024
#: A task passes its filter on and starts another after so many fingerprints.
FILTER_LENGTH = 1 << 20
FILTER = "quotient int, remainders array<long>, counts array<long>"


def quotient_bits(n: int) -> int:
    """Bits of a fingerprint that are its quotient, for n fingerprints in all."""
    return min(max((n // RUN_LENGTH).bit_length(), 1), 31)


def _filter_rows(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted fingerprints as one row per quotient."""
    shift = np.uint64(64 - bits)
    quotients = fingerprints >> shift
    starts = np.flatnonzero(np.diff(quotients, prepend=quotients[:1] + np.uint64(1)))
    offsets = pa.array(np.append(starts, len(quotients)), pa.int32())
    remainders = (fingerprints & ((np.uint64(1) << shift) - np.uint64(1))).view(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(quotients[starts].astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
        pa.ListArray.from_arrays(offsets, pa.array(counts))], ["quotient", "remainders", "counts"])


def partition_filters(fingerprints: DataFrame, bits: int) -> DataFrame:
    """The counting quotient filter of each partition of a column of 64-bit fingerprints."""
    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            n += len(held[-1])
            if n >= FILTER_LENGTH:
                yield _filter_rows(*np.unique(np.concatenate(held), return_counts=True), bits)
                held, n = [], 0
        if n:
            yield _filter_rows(*np.unique(np.concatenate(held), return_counts=True), bits)

    return map_record_batches(fingerprints, run, _parse_datatype_string(FILTER))


def merge_filters(filters: DataFrame) -> DataFrame:
    """One filter that counts what all the given ones count together."""
    def merge(runs: pa.Table) -> pa.Table:
        remainders, counts = (runs.column(c).combine_chunks().flatten().to_numpy() for c in ("remainders", "counts"))
        order = np.argsort(remainders, kind="stable")
        remainders = remainders[order]
        first = np.flatnonzero(np.diff(remainders, prepend=-1))
        values = [runs.column("quotient")[:1].to_pylist(), [remainders[first]], [np.add.reduceat(counts[order], first)]]
        types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.table([pa.array(v, t) for v, t in zip(values, types)], ["quotient", "remainders", "counts"])

    return filters.groupBy("quotient").applyInArrow(merge, FILTER)


def repeated_fingerprints(filters: DataFrame, bits: int) -> DataFrame:
    """The fingerprints that a merged filter counts more than once."""
    quotient = F.shiftleft(F.col("quotient").cast("long"), 64 - bits)
    entries = filters.select(quotient.alias("high"), F.inline(F.arrays_zip("remainders", "counts")))
    return entries.where("counts > 1").select(F.col("high").bitwiseOR(F.col("remainders")).alias("fingerprint"))


def find_exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every document; keep_id is the document that stays of its group."""
    texts = documents.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    sha256 = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    rows = stored(texts.select("id", "fingerprint", sha256), "text-fingerprints")
    bits = quotient_bits(rows.count())
    repeated = repeated_fingerprints(merge_filters(partition_filters(rows.select("fingerprint"), bits)), bits)
    equal = possible_members(texts, repeated, "fingerprint").groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(equal.where("group_size > 1").select(sha256, "keep_id", "group_size"), "equal-texts")
    found = join_group_values(rows, groups, "text_sha256", "group_size", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(doc_id), F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def without_exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; rows with a null id are left in."""
    gone = find_exact_copies(documents, doc_id, text).where("not kept").select(doc_id)
    return documents.join(gone, doc_id, "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def run_exact_copies(spark, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return find_exact_copies(read_input(spark, sf_dir, "documents"))
