"""Best row per group, as a partially aggregated ``min`` over a struct of sort keys.

``min(struct(k1, k2, ..., payload))`` orders structs field by field with
nulls first, exactly like ``ORDER BY k1, k2, ... NULLS FIRST``.  Unlike a
window with ``row_number``, the aggregate is combined map-side before the
shuffle, so a group with very many candidate rows costs one row per task
instead of one sort of the whole group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(df: DataFrame, group: list[str], order: list[str], payload: list[str] = ()) -> DataFrame:
    """One row per ``group``: the row smallest in ``order``, nulls first.

    ``order`` and ``payload`` are column names; payload columns break any
    remaining ties in the given order.  For "largest first" keys add a
    negated column and order by that.  The result has the group columns,
    then the order columns, then the payload.
    """
    best = df.groupBy(*group).agg(F.min(F.struct(*order, *payload)).alias("_best"))
    return best.select(*group, "_best.*")


def top_k_per_group(df: DataFrame, group: list[str], order: list[str], k: int,
                    buckets: int | None = None, rank_col: str = "rank") -> DataFrame:
    """The ``k`` smallest rows of each group in ``order`` (nulls first), ranked 1..k.

    ``order`` should make rows unique within a group, or ties are broken
    arbitrarily.  A group is first split into ``buckets`` by a hash of its
    order columns and each bucket keeps its own ``k`` smallest rows; the
    group's ``k`` smallest are among those, so the second ranking sees at
    most ``k * buckets`` rows per group.  A hot group is thus ranked by many
    tasks instead of being sorted whole in one.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_first() for c in order]
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets))
    local = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*sort)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return (
        local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*sort)))
        .where(F.col(rank_col) <= k)
    )
