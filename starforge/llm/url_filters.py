"""Allow or block web addresses by rules, and by what the rules say about similar addresses.

Addresses of a host form a tree of path templates.  A path segment that recurs at its place on
the host keeps its own branch; a value that only one path has there (an id, date or title)
becomes a wildcard.  The rules' verdicts are summed up the tree.  Branches of one parent whose
shares of blocked pages are alike are merged and share one verdict.

A template without a rule is judged by the deepest branch on its way that has labels.  It is
rejected if the purity of that branch, the share of blocked pages, is above one half after
smoothing: purity counts twice as much as the share of the branch above, or of all pages for a
whole host.  Pages that no rule fits count as not blocked: where rules only ever block, what
they leave out would otherwise fall with the rest.  Only shares decide, never counts, so a site
is judged alike at any size.

Null addresses and those without "://" have an empty host and path, match no rule and are
judged as the template "" of the host "".  Repeated pages are each judged, and no pages give no
rows.  Addresses of any length are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.group_joins import join_group_values
from starforge.llm.work_tables import stored
from starforge.session import read_input

#: Branches are alike if their shares of blocked pages fall into the same of so many equal ranges.
SHARE_RANGES = 4
#: What the share above a branch counts for against its own.
SMOOTHING = 0.5


@dataclass(frozen=True)
class UrlRule:
    """Holds for a host and its subdomains where the path starts with the rule's."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path of each address."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})


def matching_rule(rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits host and path."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def path_templates(pages: DataFrame) -> DataFrame:
    """(path_key, host, verdict, n, template) of the different paths; `pages` has host, path and a verdict or null."""
    key = F.xxhash64("host", "path").alias("path_key")
    segments = F.filter(F.split("path", "/"), lambda s: s != "").alias("segments")
    paths = stored(pages.groupBy("host", "path", "verdict").agg(F.count("*").alias("n")).select(key, "host", "verdict", "n", segments), "url-paths")
    places = paths.select("path_key", F.posexplode("segments").alias("depth", "segment"), "host").withColumn("place", F.xxhash64("host", "depth", "segment"))
    recurring = stored(places.groupBy("place").agg(F.count("*").alias("n_paths")).where("n_paths > 1"), "recurring-segments")
    fixed = join_group_values(places, recurring, "place", "n_paths").groupBy("path_key").agg(F.collect_set("depth").alias("fixed"))
    part = F.transform("segments", lambda segment, i: F.when(F.array_contains("fixed", i), segment).otherwise("*"))
    wild = F.transform("segments", lambda _: F.lit("*"))
    return paths.join(fixed, "path_key", "left").select("path_key", "host", "verdict", "n", F.array_join(F.coalesce(part, wild), "/").alias("template"))


def rejected_templates(labelled: DataFrame) -> DataFrame:
    """(host, template, n_pages) of the templates to block; `labelled` has host, template, a verdict or null, and n if a row stands for several pages."""
    sums = [F.sum(c).alias(c) for c in ("pages", "labels", "blocked")]
    n = F.col("n") if "n" in labelled.columns else F.lit(1)
    counts = labelled.groupBy("host", "template").agg(
        F.sum(n).alias("pages"), F.sum(F.when(F.col("verdict").isNotNull(), n).otherwise(0)).alias("labels"), F.sum(F.when(F.col("verdict") == "block", n).otherwise(0)).alias("blocked"))
    counts = stored(counts, "url-templates")
    overall = counts.agg(F.sum("blocked") / F.sum("pages")).first()[0] or 0.0
    parts = F.filter(F.split("template", "/"), lambda s: s != "")

    def node(depth: Column) -> Column:
        return F.xxhash64("host", F.slice("parts", F.lit(1), depth))

    way = F.transform(F.sequence(F.lit(0), F.size("parts")), lambda i: F.struct(
        i.alias("depth"), node(i).alias("node"), F.when(i > 0, node(F.greatest(i - 1, F.lit(0)))).alias("parent")))
    tree = counts.withColumn("parts", parts).withColumn("way", F.explode(way)).select("host", "template", "pages", "labels", "blocked", "way.*")
    nodes = stored(tree.groupBy("node", "parent").agg(*sums).withColumn("share", F.col("blocked") / F.col("pages")), "url-branches")
    alike = F.least(F.floor(F.col("share") * SHARE_RANGES), F.lit(SHARE_RANGES - 1)).alias("alike")
    labelled_nodes = nodes.where("labels > 0").select("node", "parent", alike, "pages", "blocked")
    merged = labelled_nodes.where("parent is not null").groupBy("parent", "alike").agg((F.sum("blocked") / F.sum("pages")).alias("purity"))
    above = nodes.select(F.col("node").alias("parent"), F.col("share").alias("above"))
    branches = labelled_nodes.select("node", "parent", "alike").join(merged.join(above, "parent"), ["parent", "alike"]).select("node", "purity", "above")
    hosts = nodes.where("parent is null and labels > 0").select("node", F.col("share").alias("purity"), F.lit(overall).alias("above"))
    judged = branches.unionByName(hosts).select("node", ((F.col("purity") + SMOOTHING * F.col("above")) / (1 + SMOOTHING)).alias("smoothed"))
    return (tree.join(judged, "node").groupBy("host", "template").agg(F.max_by("smoothed", "depth").alias("smoothed"), F.max("pages").alias("n_pages"))
            .where("smoothed > 0.5").select("host", "template", "n_pages"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to every page."""
    name, verdict = matching_rule(rules)
    judged = with_host_and_path(pages).withColumns({"rule": name, "verdict": verdict})
    templates = stored(path_templates(judged), "path-templates")
    key = F.xxhash64("host", "template").alias("template_key")
    rejected = stored(rejected_templates(templates).select(key, "n_pages"), "rejected-templates")
    learnt = join_group_values(templates.where("verdict is null").select("path_key", "n", key), rejected, "template_key", "n_pages").select("path_key", "n")
    pages = judged.withColumn("path_key", F.xxhash64("host", "path"))
    found = join_group_values(pages, stored(learnt, "rejected-paths"), "path_key", "n", "left")
    return found.withColumn("verdict", F.coalesce("verdict", F.when(F.col("n").isNotNull(), "block"), F.lit("allow"))).drop("path_key", "n")


def run_url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    return judge_urls(read_input(spark, sf_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
