"""Small Hadoop file-system helpers used to inspect stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly below ``path`` (metadata folders excluded)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if dirs_only and not st.isDirectory():
            continue
        out.append(name)
    return sorted(out)
