"""Shared helpers for vector search: usable vectors, and copies that can't matter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` without null ids and vectors and those with null or non-finite components.

    Of rows that share an id, the one with the smallest vector stays.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("id").agg(
        F.min("vector").alias("vector"))


def first_copies(vectors: DataFrame, most: int) -> DataFrame:
    """Keep the ``most`` smallest ids of each vector: ties go to smaller ids, so no other copy is ever found."""
    order = Window.partitionBy("vector").orderBy("id")
    return vectors.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= most).drop("copy")


def matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """A column of lists as a matrix; shorter vectors are filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy().astype(dtype)
    if len(set(sizes.tolist())) == 1:
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), max(sizes)), dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best_ranked(found: DataFrame, k: int, score: Column | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
