"""Groups of ids that are linked over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def linked_ids(members: DataFrame, member: str, key: str) -> DataFrame:
    """(member, group): members that share a key are linked; group is the smallest member that can be reached.

    In each turn every key takes the smallest group of its members, and every member the
    smallest of its keys and of the member that names its group, so long chains get short fast.
    Each turn is stored, which keeps plans and lost work small.
    """
    spark, root = members.sparkSession, run_folder(members.sparkSession, "linked-ids")
    edges = members.select(F.col(member).alias("member"), F.col(key).alias("key")).where("member is not null and key is not null").distinct()
    edges.write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    groups = edges.select("member").distinct().withColumn("group", F.col("member"))
    turn, changed = 0, True
    while changed:
        of_key = edges.join(groups, "member").groupBy("key").agg(F.min("group").alias("group"))
        nearest = edges.join(of_key, "key").groupBy("member").agg(F.min("group").alias("near"))
        further = groups.select(F.col("member").alias("near"), F.col("group").alias("far"))
        found = nearest.join(further, "near").join(groups, "member").select("member", F.least("near", "far").alias("group"), (F.least("near", "far") < F.col("group")).alias("changed"))
        turn += 1
        found.write.parquet(f"{root}/turn-{turn}")
        found = spark.read.parquet(f"{root}/turn-{turn}")
        changed = found.where("changed").limit(1).count() > 0
        groups = found.drop("changed")
    return groups.select(F.col("member").alias(member), "group")
