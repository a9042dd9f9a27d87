"""Top-k per group and overall, with complete tie-breaks.

Every ranking orders by its measure and then by enough columns to make the
order total, so results never depend on partitioning or row order. Rank
with ``row_number`` after aggregating: the window input is one row per
group member, and Spark inserts a partial per-group limit before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ties never add rows."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    if rank_col is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank_col)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows overall by ``order`` (planned as a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
