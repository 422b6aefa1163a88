"""Add columns that numpy computes from a text column."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from starforge.llm.text_arrays import Texts, slices


#: Texts go to Python in batches of about so many bytes, or one text.
BATCH_BYTES = "4m"


def map_record_batches(df: DataFrame, run: Callable, schema: StructType) -> DataFrame:
    """df.mapInArrow for columns of any name, dots included, in small batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    before, after = df.columns, [f"c{i}" for i in range(len(schema))]

    def renamed(batches):
        for batch in run(b.rename_columns(before) for b in batches):
            yield batch.rename_columns(after)

    plain = StructType([StructField(name, f.dataType, f.nullable) for name, f in zip(after, schema)])
    return df.toDF(*[f"c{i}" for i in range(len(before))]).mapInArrow(renamed, plain).toDF(*schema.names)


def add_text_columns(df: DataFrame, columns: str, compute: Callable[[Texts], list[np.ndarray]], text: str = "text") -> DataFrame:
    """Append `columns` ("name type, ..."), replacing any of the same names; compute gets a slice of texts.

    A null text counts as an empty one.  All other columns and all rows are kept.
    """
    new = _parse_datatype_string(columns)
    schema = StructType([f for f in df.schema if f.name not in new.names] + list(new))

    def run(batches):
        for batch in batches:
            parts = [compute(texts) for _, _, texts in slices(batch.column(batch.schema.get_field_index(text)))]
            if not parts:
                continue
            kept = [i for i, name in enumerate(batch.schema.names) if name not in new.names]
            values = [pa.array(np.concatenate(column)) for column in zip(*parts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *values], [*(batch.schema.names[i] for i in kept), *new.names])

    return map_record_batches(df, run, schema)
