"""Whiten embeddings: rotate and scale them so that their components are uncorrelated, with variance one.

Entries are first put on a whole-number grid, so that equal vectors are exactly equal.

1. Equal vectors are grouped, within each task first.  All further work is done once for each
   distinct vector, however many rows have it.
2. The fit weighs each distinct vector by its number of rows, or by one.  Tasks centre their
   vectors and add up weighted products, one matrix each; Spark sums the matrices entry by
   entry.  Only sums come to the driver: as many as the square of a vector's length.
3. Each distinct vector is projected on the leading components and scaled.
4. The results are joined back to the rows.

Rows whose vector is null, or holds null, NaN or infinite entries, are left out.  Shorter
vectors count as filled up with zeros.  Rows may repeat, and a row id may be null.  Directions
in which the vectors do not vary have no component, so no rows are returned for an empty table
or one with a single distinct vector.  Columns other than id and vector are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from starforge.llm.group_joins import join_group_values
from starforge.llm.work_tables import stored
from starforge.session import read_input

GRID_STEPS = 64
#: Keeps the grid's numbers positive.
GRID_ORIGIN = 1_000_000
COMPONENTS = 16
RESULTS = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def grid_vectors(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(id, x): each usable vector as whole numbers, floor(64 * entry) + 1000000."""
    vectors = embeddings.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    usable = vectors.where(F.col("v").isNotNull() & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    return usable.select("id", F.transform("v", lambda c: F.floor(c * GRID_STEPS).cast("long") + GRID_ORIGIN).alias("x"))


def distinct_vectors(grid: DataFrame) -> DataFrame:
    """(key, x, n_rows): each distinct vector once; key is a digest to join rows by."""
    return grid.groupBy("x").agg(F.count(F.lit(1)).alias("n_rows")).select(vector_key().alias("key"), "x", "n_rows")


def vector_key():
    return F.unhex(F.md5(F.array_join("x", ",")))


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its column x as a matrix of `length` columns."""
    for batch in batches:
        x = batch.column(batch.schema.get_field_index("x"))
        sizes, values = np.diff(x.offsets.to_numpy()), x.flatten().to_numpy()
        if (sizes == length).all():
            yield batch, values.reshape(-1, length)
        else:
            matrix = np.full((len(sizes), length), GRID_ORIGIN)
            matrix[np.arange(length) < sizes[:, None]] = values
            yield batch, matrix


def _summed(vectors: DataFrame, length: int, part: Callable, kind: str, n_cells: int) -> np.ndarray:
    """The sum over all vectors of part(matrix, weights), an array of n_cells numbers."""
    def run(batches):
        total = None
        for batch, x in _matrices(batches, length):
            value = part(x, batch.column(batch.schema.get_field_index("weight")).to_numpy())
            total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_cells)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(n_cells, "int64" if kind == "long" else "float64")
    for cell, value in vectors.select("x", "weight").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and their unit vectors as columns; directions without variance are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    varies = values > np.trace(covariance) * len(covariance) * np.finfo(float).eps
    return values[varies], vectors[:, varies]


def _whitened(vectors: DataFrame, length: int, n: int, sums: np.ndarray, scaled: np.ndarray) -> DataFrame:
    """(key, n_rows, weight, deviation, x): x is now the whitened vector."""
    mean = sums / n

    def run(batches):
        for batch, x in _matrices(batches, length):
            centred = x - mean
            apart = n * x - sums       # may wrap, and so may its squares: what is below 2**63 in the end is exact
            deviation = (apart * apart).sum(axis=1)
            too_large = ((n * centred) ** 2).sum(axis=1) >= 2.0 ** 63
            white = pa.array((centred @ scaled).ravel())
            offsets = pa.array(np.arange(len(x) + 1) * scaled.shape[1], pa.int32())
            columns = [batch.column(batch.schema.get_field_index(c)) for c in ("key", "n_rows", "weight")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(deviation, mask=too_large), pa.ListArray.from_arrays(offsets, white)],
                                             ["key", "n_rows", "weight", "deviation", "x"])

    return vectors.mapInArrow(run, "key binary, n_rows long, weight long, deviation long, x array<double>")


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS, weigh_by_rows: bool = False) -> DataFrame:
    """One row for each usable embedding and component.

    n is the weight of all vectors, deviation the exact squared distance of n * x from the sum
    of all vectors (null beyond 64 bits), explained the component's share of all variance, and
    identity_error the largest difference of the whitened vectors' covariance from the identity.
    """
    grid = grid_vectors(embeddings, vec_id, embedding)
    weight = F.col("n_rows") if weigh_by_rows else F.lit(1).cast("long")
    vectors = stored(distinct_vectors(grid).withColumn("weight", weight), "distinct-vectors")
    n, length = vectors.agg(F.sum("weight"), F.max(F.size("x"))).first()
    nothing = embeddings.sparkSession.createDataFrame([], StructType([embeddings.select(vec_id).schema[0], *_parse_datatype_string(RESULTS)]))
    if not length:
        return nothing
    sums = _summed(vectors, length, lambda x, w: w @ x, "long", length)
    mean = sums / n

    def products(x, w):
        centred = x - mean
        return centred.T @ (centred * w[:, None])

    covariance = _summed(vectors, length, products, "double", length * length).reshape(length, length) / n
    values, directions = leading_components(covariance, components)
    if not len(values):
        return nothing
    white = stored(_whitened(vectors, length, n, sums, directions / np.sqrt(values)), "whitened-vectors")
    k = len(values)
    spread = _summed(white, k, lambda x, w: x.T @ (x * w[:, None]), "double", k * k).reshape(k, k) / n
    rows = stored(grid.select("id", vector_key().alias("key")), "vector-rows")
    found = join_group_values(rows, white.drop("weight"), "key", "n_rows")
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance)))
    return (found.select("id", "deviation", F.posexplode("x").alias("i", "whitened"))
            .select(F.col("id").alias(vec_id), (F.col("i") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("i")).alias("explained"), F.lit(float(np.abs(spread - np.eye(k)).max())).alias("identity_error")))


def run_whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every usable embedding, fitted on distinct vectors."""
    return whiten(read_input(spark, sf_dir, "embeddings"))
