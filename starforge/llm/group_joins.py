"""Give every row the values of its group, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is heavy; there are at most 1 / HEAVY_SHARE of them.
HEAVY_SHARE = 0.001


def join_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """rows joined with groups on `key`; `size` is the groups' column with their number of rows.

    Heavy groups are so few that they can be broadcast whatever the number of rows, so their
    rows stay where they are.  All other rows are shuffled by key.  Both tables are read twice,
    so they should be stored ones.  Null keys match nothing.
    """
    limit = rows.count() * HEAVY_SHARE
    heavy, light = groups.where(F.col(size) > limit), groups.where(F.col(size) <= limit)
    spread = rows.join(F.broadcast(heavy), key)
    others = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key, how)
    return spread.unionByName(others)
