"""Remove lines that repeat an earlier line, exactly or, if long enough, with one character edited.

Two lines are within one edit if deleting one character makes them equal, in one of three ways:

- a line less one character is the other line (insertion or deletion);
- both lines less the character at the same place are equal (substitution);
- the lines are equal.

So every line gives off keys for its deletion variants, and lines that share a key are
within one edit.  The earliest line of a key is found by a grouped minimum: no pairs are
formed, however many lines share a key.  Edit distance is checked once more on the texts.

Variants are only made where a line can have a neighbour.  One edit leaves the first or
the second half of a line as it is, so a line whose halves no other line has is done with.
The others are compared without one short stretch after the other, and characters are
deleted only in stretches outside which some other line is the same.

Order is by doc_id (nulls first), then text, then place in the text.  A line goes if any
earlier line of any document is within one edit, no matter whether that one stays.  Lines
of fewer than `min_chars` characters only go if an earlier line is the same.  Blank lines
always stay, so null and empty texts do not change.  Of repeated documents with one id the lines count once and stay in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.token_bitmaps import possible_members
from starforge.llm.work_tables import stored
from starforge.session import read_input

#: One edit makes another word or number of a shorter line, so only exact repeats of those are copies.
MIN_CHARS = 20
WHITE_SPACE = " \t\r\v\f\u0085\u00a0\u2028\u2029\u3000"
#: Characters in a stretch.
STRETCH = 16


def _place(doc_id: str = "doc_id") -> Column:
    return F.struct(doc_id, "text_key", "line_no")


def is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def document_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, line_no, line) of all lines that are not blank; line_no counts from 0."""
    return (documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(~is_blank(F.col("line"))))


def stretch_keys(line: str = "line") -> Column:
    """(key, longer, cut) for each stretch of a line: the key of what is left without it.

    If one edit turns a line into another, they are equal outside the stretch with the edit.
    Stretches are those of the longer line of a pair, so each line also has keys for a
    neighbour that is one character longer; `longer` tells for which length a key is.
    """
    def keys(longer: Column) -> Column:
        cuts = F.sequence(F.lit(0), F.greatest(longer - 1, F.lit(0)), F.lit(STRETCH))
        return F.transform(cuts, lambda cut: F.struct(
            F.xxhash64(longer, cut, F.left(F.col(line), cut), F.right(F.col(line), F.greatest(longer - cut - STRETCH, F.lit(0)))).alias("key"),
            longer.alias("longer"), cut.alias("cut")))
    return F.concat(keys(F.length(line)), keys(F.length(line) + 1))


def half_keys(line: str = "line") -> Column:
    """The same for stretches of half a line, as plain expressions, which run faster on all the lines there are."""
    def halves(longer: Column) -> list[Column]:
        left = F.floor(longer / 2).cast("int")
        return [F.xxhash64(longer, F.lit("left"), F.left(F.col(line), left)), F.xxhash64(longer, F.lit("right"), F.right(F.col(line), longer - left))]
    return F.array(*halves(F.length(line)), *halves(F.length(line) + 1))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows whose key another line has too; keys has key and line_key."""
    shared = keys.groupBy("key").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low != high").select("key")
    return keys.join(shared, "key", "left_semi")


def deletion_variants(lines: DataFrame) -> DataFrame:
    """(key, whole, line_key, first): a key for each way in which a line can meet a neighbour.

    whole tells a line itself from the longer lines that become it by a deletion; it is null
    for lines that meet by a substitution.  Characters are deleted where the line has a
    stretch outside which another line is equal.
    """
    stretches = shared_keys(stored(lines.select("line_key", F.explode(stretch_keys()).alias("s")).select("line_key", "s.*"), "line-stretches"))
    found = lines.join(stretches.select("line_key", "longer", "cut").distinct(), "line_key")
    same_length = F.col("longer") == F.length("line")
    places = F.sequence(F.col("cut") + 1, F.least(F.col("cut") + STRETCH, F.length("line")))
    def without(i: Column) -> Column:
        return F.concat(F.substring("line", F.lit(1), i - 1), F.substring("line", i + 1, F.length("line")))
    deleted = F.flatten(F.transform(places, lambda i: F.array(
        F.struct(F.xxhash64(i, without(i)).alias("key"), F.lit(None).cast("boolean").alias("whole")),
        F.struct(F.xxhash64(without(i)).alias("key"), F.lit(False).alias("whole")))))
    itself = F.array(F.struct(F.xxhash64("line").alias("key"), F.lit(True).alias("whole")))
    return (found.select("line_key", "first", F.explode(F.when(same_length, deleted).otherwise(itself)).alias("v"))
            .select("v.key", "v.whole", "line_key", "first").distinct())


def near_repeats(lines: DataFrame) -> DataFrame:
    """(line_key) of the distinct lines with an earlier line within one edit; `lines` has line_key, first and line."""
    variants = stored(deletion_variants(lines), "deletion-variants")
    at = F.struct("first", "line_key")
    earliest = variants.groupBy("key").agg(
        F.min(F.when(F.col("whole").isNull(), at)).alias("same_place"), F.min(F.when(F.col("whole"), at)).alias("itself"),
        F.min(F.when(~F.col("whole"), at)).alias("longer"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("whole").isNull(), F.col("same_place")).when(F.col("whole"), F.col("longer")).otherwise(F.col("itself"))
    pairs = (variants.join(earliest, "key").withColumn("other", other).where("other.first < first")
             .select("line_key", F.col("other.line_key").alias("other_key")).distinct())
    texts = lines.select("line_key", "line")
    others = texts.toDF("other_key", "other_line")
    return pairs.join(texts, "line_key").join(others, "other_key").where(F.levenshtein("line", "other_line", 1) == 1).select("line_key").distinct()


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_key, staying): the places of the lines that no earlier line repeats, of documents with any."""
    lines = document_lines(documents)
    halves = F.when(F.length("line") >= min_chars, half_keys())
    keyed = lines.select(F.xxhash64("line").alias("line_key"), _place().alias("first"), halves.alias("halves"))
    first = stored(keyed.groupBy("line_key").agg(F.min("first").alias("first"), F.first("halves").alias("halves")), "distinct-lines")
    with_neighbour = shared_keys(first.select("line_key", F.explode("halves").alias("key"))).select("line_key").distinct()
    neighbours = stored(first.join(with_neighbour, "line_key", "left_semi").select("line_key", "first"), "neighbouring-lines")
    texts = possible_members(lines.where(F.length("line") >= min_chars).withColumn("line_key", F.xxhash64("line")), neighbours, "line_key").join(
        neighbours.select("line_key", "first.*", "first"), ["line_key", "doc_id", "text_key", "line_no"]).select("line_key", "first", "line").dropDuplicates(["line_key"])
    near = near_repeats(stored(texts, "neighbouring-lines"))
    return (first.join(near, "line_key", "left_anti").select("first.*").groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("staying")))


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents, all columns kept, with repeated lines taken out of `text`; n_removed counts them."""
    d = documents.withColumn("_text_key", F.xxhash64("text")).alias("d")
    s = repeated_lines(documents, min_chars).alias("s")
    joined = d.join(s, F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d._text_key") == F.col("s.text_key")), "left")
    lines = F.split("d.text", "\n")
    stays = F.filter(lines, lambda line, i: is_blank(line) | F.array_contains(F.coalesce("s.staying", F.array().cast("array<int>")), i))
    result = joined.withColumn("_stays", stays)
    columns = [F.when(F.size("_stays") == F.size(lines), F.col("d.text")).otherwise(F.array_join("_stays", "\n")).alias("text") if c == "text" else F.col(f"d.`{c}`")
               for c in documents.columns if c != "n_removed"]
    return result.select(*columns, F.coalesce(F.size(lines) - F.size("_stays"), F.lit(0)).cast("long").alias("n_removed"))


def run_line_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document without the lines that earlier lines repeat."""
    return without_repeated_lines(read_input(spark, sf_dir, "documents").select("doc_id", "text"))
