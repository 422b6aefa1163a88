"""SAS datasets (XPORT transport files or sas7bdat) read in parallel into typed rows.

Spark has no SAS source, so the files are listed with the ``binaryFile`` source (paths
and sizes only; the content column is pruned) and spread so that each task decodes its
own files with pandas' SAS reader, chunk by chunk, through pyarrow's filesystem layer
(local, HDFS or object store).  A file is never loaded whole: memory per task is one
chunk.  Columns are matched to the declared schema by name, ignoring case; numeric
missing values and blank character values become NULL.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, _parse_datatype_string

SAS_FORMATS = {".xpt": "xport", ".xport": "xport", ".sas7bdat": "sas7bdat"}

# pandas decodes the all-zero IBM float (SAS zero) as the smallest normalised IBM value,
# 16**-65; no other IBM bit pattern decodes to it, so it is read back as zero.
_IBM_ZERO_AS_DECODED = 16.0 ** -65


def _sas_format(path: str) -> str:
    ext = os.path.splitext(path)[1].lower()
    if ext not in SAS_FORMATS:
        raise ValueError(f"not a SAS dataset file: {path}")
    return SAS_FORMATS[ext]


def _open(path: str):
    """A seekable binary stream for a local path, ``file:`` URI or remote URI."""
    import pyarrow.fs as pafs
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return open(path, "rb")
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _typed(chunk: pd.DataFrame, schema: StructType, encoding: str) -> pd.DataFrame:
    by_name = {c.lower(): c for c in chunk.columns}
    out = {}
    for field in schema.fields:
        src = by_name.get(field.name.lower())
        if src is None:
            out[field.name] = pd.Series([None] * len(chunk), dtype=object)
            continue
        col = chunk[src]
        if field.dataType.typeName() == "string":
            col = col.map(lambda v: v.decode(encoding) if isinstance(v, bytes) else v)
            col = col.map(lambda v: None if v is None or (isinstance(v, float) and v != v)
                          or (isinstance(v, str) and v.strip() == "") else v)
        out[field.name] = col
    return pd.DataFrame(out, index=chunk.index)


def read_sas_files(spark: SparkSession, pattern: str, schema: StructType | str, chunk_rows: int = 100_000,
                   encoding: str = "utf-8", path_column: str | None = None) -> DataFrame:
    """Read every SAS dataset matching ``pattern`` into rows of ``schema``.

    Files are range-partitioned on their path into one task per file (a count of the
    listed files is the only value taken to the driver), so a month's file never waits
    behind another.  Casting to the declared types happens on the JVM side afterwards.
    """
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    listing = spark.read.format("binaryFile").load(pattern).select("path", "length")
    files = listing.count()
    if files == 0:
        raise FileNotFoundError(f"no SAS dataset files match {pattern}")
    spread = listing.repartitionByRange(files, "path")
    raw_schema = StructType([f if f.dataType.typeName() == "string" else StructField(f.name, DoubleType())
                             for f in schema.fields])
    if path_column:
        raw_schema = raw_schema.add(path_column, "string")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as stream:
                    reader = pd.read_sas(stream, format=_sas_format(path), chunksize=chunk_rows)
                    with reader:
                        for chunk in reader:
                            typed = _typed(chunk, schema, encoding)
                            for f in schema.fields:
                                if f.dataType.typeName() != "string":
                                    num = pd.to_numeric(typed[f.name], errors="coerce")
                                    if _sas_format(path) == "xport":
                                        num = num.mask(num.abs() == _IBM_ZERO_AS_DECODED, 0.0)
                                    typed[f.name] = num
                            if path_column:
                                typed[path_column] = path
                            yield typed

    rows = spread.mapInPandas(decode, raw_schema)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                       *([path_column] if path_column else []))
