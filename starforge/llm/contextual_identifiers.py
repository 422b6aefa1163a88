"""Find personal identifiers by their form, and further ones by the words before them.

Mail addresses, IP addresses, card and phone numbers of regular form, and long keys after words
like "token", are the seeds.  The one to three words in front of an identifier are its context
patterns ("phone:", "call me at"); a single word counts only if it ends in a sign, since words
like "at" say little.  Patterns and the strings seen after them form a graph that is scored in turns:

- a pattern is as good as the share of identifiers among all that follows it in the whole
  corpus, each counted with its own score;
- a string is as good as the best pattern it was seen after; seeds have the score 1.

Only patterns of high confidence pass their score on.  The strings that they find lead to new
patterns in the next turn, which find more.  Strings that may be identifiers are words with a
digit or an @, and numbers written in groups ("030 5551234"); after a pattern of high
confidence they are taken for one of the kind that the pattern mostly introduces, although
their form alone does not show it.

Everything runs as column expressions, joins and grouped sums, in time that follows the length
of a text whatever the number of matches.  Null texts count as empty and have no identifiers;
repeated documents are each reported; no documents give no rows.  Columns other than id and
text are ignored.  Positions count characters; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.token_bitmaps import possible_members
from starforge.llm.work_tables import stored
from starforge.session import read_input

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
#: Each begins where the last match ended or where no longer match could have begun, which keeps the search linear.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    SECRET: r"(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\x20?[:=]\x20?[\"']?[a-z0-9+/_-]{16,}+",
}
#: A character without which no match is possible.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+", SECRET: None}
#: Digits, in brackets or not, that are not the start of a longer word, a time or a decimal.
DIGIT_GROUP = r"(?:\([0-9]++\)|[0-9]++)(?![._%+@/-]*[A-Za-z@_%+/]|[:,][0-9])"
#: Several such groups with four digits or more, joined by brackets or a single space, dot or hyphen.
NUMBER = rf"(?=(?:[\x20().-]{{0,3}}[0-9]){{4}})\+?{DIGIT_GROUP}(?:[\x20.-]?{DIGIT_GROUP})++(?![.-]?[A-Za-z0-9])"
#: What may turn out to be an identifier: a number in groups, or a word with a digit or an @, without surrounding punctuation.
CANDIDATE = rf"(?<![^\x20\x09-\x0D\"'(<\[=:])(?:{NUMBER}|[A-Za-z._%+-]*+[0-9@][A-Za-z0-9._%+@/-]{{3,}}(?<![.,;:]))"
#: Where one word ends: at white space, and after signs that can tie it to what follows.
WORD_END = r"[\x20\x09-\x0D]+|(?<=[\"'(<\[=:])(?=[^\x20\x09-\x0D])"
#: A single word is a pattern only if it ends in one of these.
LEADING_SIGNS = list("\"'(<[=:#.")
PATTERN_WORDS = 3
LEAST_SEEDS, LEAST_CONFIDENCE, TURNS = 3, 0.5, 3
SPAN = "struct<start:int,end:int,value:string,before:array<string>>"
#: Stands for each character of a seed when candidates are looked for.
COVER = "\0"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def bound(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """Each number plus all before it: after k turns, each entry is the sum of the last 2 ** k numbers up to it."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int")), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i - step), F.lit(0))))


def last_words(gap: Column, is_first: Column) -> Column:
    """The last words of what lies between two matches, in lower case; what is tied to the earlier match is none."""
    words = F.split(F.lower(gap), WORD_END)
    whole = F.filter(words, lambda word, i: (word != "") & (is_first | (i > 0)))
    return bound(whole, lambda w: F.slice(w, F.greatest(F.size(w) - PATTERN_WORDS + 1, F.lit(1)), F.lit(PATTERN_WORDS)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: start, end, value and the words before."""
    values = F.concat(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array(F.lit(None).cast("string")))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))

    def spans(parts: Column) -> Column:
        ends = running_sums(F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))))
        placed = F.zip_with(F.transform(parts, lambda p, i: F.struct(p["gap"].alias("gap"), p["value"].alias("value"), i.alias("i"))), ends,
                            lambda p, end: F.struct(p["gap"].alias("gap"), p["value"].alias("value"), p["i"].alias("i"), end.alias("end")))
        return F.transform(F.filter(placed, lambda p: p["value"].isNotNull()), lambda p: F.struct(
            (p["end"] - F.length(p["value"])).alias("start"), p["end"].alias("end"), p["value"].alias("value"), last_words(p["gap"], p["i"] == 0).alias("before")))

    return F.when(text.rlike(pattern), bound(parts, spans)).otherwise(no_spans())


def covered(text: Column, kind: str) -> Column:
    """The text with the seeds of a kind covered, each character by one."""
    values = F.concat(F.regexp_extract_all(text, F.lit(FORMS[kind]), F.lit(0)), F.array(F.lit("")))
    parts = F.arrays_zip(F.split(text, FORMS[kind], -1).alias("gap"), values.alias("value"))
    return F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.when(
        is_valid(kind, p["value"]), F.repeat(F.lit(COVER), F.length(p["value"]))).otherwise(p["value"]))), "")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the check-digit test of payment cards."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("double") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    if kind == SECRET:
        return secret_of(value).rlike("[0-9]")
    return F.lit(True)


def secret_of(match: Column) -> Column:
    """The key in a match that begins with its name."""
    return F.regexp_extract(match, r"[A-Za-z0-9+/_-]*$", 0)


def seed_spans(text: Column, kind: str) -> Column:
    """The spans of regular form of one kind."""
    possible = F.contains(text, F.lit(SIGNS[kind])) if SIGNS[kind] else F.lit(True)
    if kind != "email":
        possible = possible & F.col("has_digit")
    spans = F.filter(matches(text, FORMS[kind]), lambda s: is_valid(kind, s["value"]))
    if kind == SECRET:
        def key(s: Column) -> Column:
            name = F.left(s["value"], F.length(s["value"]) - F.length(secret_of(s["value"])))
            words = F.concat(s["before"], F.filter(F.split(F.lower(name), WORD_END), lambda w: w != ""))
            return F.struct((s["end"] - F.length(secret_of(s["value"]))).alias("start"), s["end"].alias("end"), secret_of(s["value"]).alias("value"),
                            F.slice(words, F.greatest(F.size(words) - PATTERN_WORDS + 1, F.lit(1)), F.lit(PATTERN_WORDS)).alias("before"))
        spans = F.transform(spans, key)
    return F.when(possible, spans).otherwise(no_spans())


def identifier_mentions(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, email, ip, card, phone, secret, candidates): the spans of each document."""
    text = F.coalesce("text", F.lit(""))
    d = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text")).withColumn("has_digit", F.col("text").rlike("[0-9]"))
    kinds = (*KINDS, SECRET)
    d = d.withColumns({k: seed_spans(F.col("text"), k) for k in kinds})
    for kind in kinds:
        d = d.withColumn("text", F.when(F.size(kind) > 0, covered(F.col("text"), kind)).otherwise(F.col("text")))
    possible = F.col("has_digit") | F.contains("text", F.lit("@"))
    return d.select("doc_id", "text_key", *kinds, F.when(possible, matches(F.col("text"), CANDIDATE)).otherwise(no_spans()).alias("candidates"))


def pattern_keys(words: Column, last: Column) -> Column:
    """Keys of the runs of one to three words that end in place `last` of an array; null where there is none."""
    word = F.get(words, last)
    keys = [F.when(F.right(word, F.lit(1)).isin(LEADING_SIGNS), F.xxhash64(word))]
    keys += [F.when(last >= n - 1, F.xxhash64(*[F.get(words, last - k) for k in range(n - 1, -1, -1)])) for n in range(2, PATTERN_WORDS + 1)]
    return F.array(*keys)


def instances(mentions: DataFrame) -> DataFrame:
    """One row per mention and pattern before it: doc_id, text_key, key, start, end, value and kind, null for candidates."""
    def mention(kind: Column):
        return lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"))

    seeds = [F.transform(k, mention(F.lit(k))) for k in (*KINDS, SECRET)]
    rows = mentions.select("doc_id", "text_key", F.inline(F.concat(*seeds, F.transform("candidates", mention(F.lit(None).cast("string"))))))
    rows = rows.where((F.size("before") > 0) & ~F.exists("before", lambda word: F.contains(word, F.lit(COVER))))
    return rows.select("doc_id", "text_key", "kind", "start", "end", "value", F.explode(pattern_keys(F.col("before"), F.size("before") - 1)).alias("key")).where("key is not null")


def pattern_uses(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """(key, used): how often each of the patterns stands in the texts."""
    words = F.filter(F.split(F.lower("text"), WORD_END), lambda word: word != "")
    runs = documents.select(words.alias("words")).select(F.explode(F.flatten(F.transform("words", lambda _, i: pattern_keys(F.col("words"), i)))).alias("key"))
    return possible_members(runs, patterns, "key").groupBy("key").agg(F.count("*").alias("used"))


def scored_patterns(documents: DataFrame, found: DataFrame) -> DataFrame:
    """(key, confidence, kind) of the patterns that mostly introduce identifiers.

    Patterns before fewer than LEAST_SEEDS different strings are not scored, nor are those that
    would lack confidence even if all those strings were identifiers.  Most of these are known
    from the documents with digits alone, so few are left to count in all documents.
    """
    edges = stored(found.groupBy("key", "value").agg(F.count("*").alias("n"), F.max("kind").alias("seed")), "pattern-instances")
    often = edges.groupBy("key").agg(F.count("*").alias("strings"), F.sum("n").alias("followed")).where(F.col("strings") >= LEAST_SEEDS)
    for texts in (documents.where(F.col("text").rlike("[0-9@]")), documents):
        used = F.greatest(F.coalesce("used", F.lit(0)), "followed")
        counted = often.join(pattern_uses(texts, often), "key", "left").withColumn("used", used)
        likely = stored(counted.where(F.col("followed") >= LEAST_CONFIDENCE * F.col("used")), "likely-patterns")
        often = likely.drop("used")
    edges = stored(edges.join(likely.select("key", "used"), "key"), "likely-pattern-instances")
    scored = edges.withColumns({"score": F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0), "kind": F.col("seed")})
    for turn in range(TURNS):
        by_kind = scored.groupBy("key", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("good"), F.count_if(F.col("score") > 0).alias("strings"), F.max("used").alias("used"))
        patterns = by_kind.groupBy("key").agg((F.sum("good") / F.max("used")).alias("confidence"), F.sum("strings").alias("strings"), F.max(F.struct("good", "kind"))["kind"].alias("kind"))
        patterns = patterns.where((F.col("strings") >= LEAST_SEEDS) & (F.col("confidence") >= LEAST_CONFIDENCE)).select("key", "confidence", "kind")
        if turn < TURNS - 1:
            best = edges.where("seed is null").join(patterns, "key").groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("best"))
            scored = edges.join(best, "value", "left").withColumns({
                "score": F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))), "kind": F.coalesce("seed", "best.kind")})
    return patterns


def find_identifiers(documents: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, secret, discovered): arrays of spans; discovered ones also carry their kind."""
    mentions = stored(identifier_mentions(documents), "identifier-mentions")
    found = stored(instances(mentions), "identifier-instances")
    patterns = stored(scored_patterns(documents, found), "identifier-patterns")
    candidates = possible_members(found.where("kind is null").drop("kind"), patterns, "key").join(patterns, "key")
    unseen = (candidates.groupBy("doc_id", "text_key", "start", "end", "value").agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("discovered")))
    m, u = mentions.drop("candidates").alias("m"), unseen.alias("u")
    joined = m.join(u, F.col("m.doc_id").eqNullSafe(F.col("u.doc_id")) & F.col("m.text_key").eqNullSafe(F.col("u.text_key")), "left")
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return joined.select("m.doc_id", *[f"m.{k}" for k in (*KINDS, SECRET)], F.coalesce("u.discovered", nothing).alias("discovered"))


def span_list(with_discovered: bool) -> Column:
    """kind:start:end of all spans by kind and start, joined by commas; the first four kinds alone, or secrets and discovered ones as well."""
    def place(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"))

    def of_kind(kind: str) -> Column:
        spans = F.transform(kind, place)
        if with_discovered:
            spans = F.array_sort(F.concat(spans, F.transform(F.filter("discovered", lambda s: s["kind"] == kind), place)))
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of_kind, (*KINDS, SECRET) if with_discovered else KINDS)), ",")


def run_identifier_spans(spark, sf_dir: str) -> DataFrame:
    """Identifiers in every document: counts and positions of the regular ones, and number and positions of all."""
    found = find_identifiers(read_input(spark, sf_dir, "documents"))
    n_found = sum((F.size(k) for k in (*KINDS, SECRET)), F.size("discovered")).cast("long")
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_list(False), 256).alias("base_sha256"), span_list(True).alias("spans"), n_found.alias("n_found"))
