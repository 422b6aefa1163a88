"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps neither repeat the work nor depend on one executor."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
