"""Categorical helpers: lumping rare values and ordering levels by frequency with pinned levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lump_rare(df: DataFrame, col: str, min_count: int, other_label: str) -> DataFrame:
    """Relabel values of ``col`` held by fewer than ``min_count`` rows; NULL stays NULL.

    Counts per value are a partial aggregation joined back on the value.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_lump_n"))
    joined = df.join(counts, col, "left")
    lumped = F.when(F.col("_lump_n") < min_count, F.lit(other_label)).otherwise(F.col(col))
    return joined.withColumn(col, lumped).drop("_lump_n").select(*df.columns)


def level_ranks(df: DataFrame, col: str, pin_first: Sequence[str] = (), pin_last: Sequence[str] = ()) -> DataFrame:
    """``(col, level_rank)`` for the non-NULL levels of ``col``.

    Pinned-first levels come first in the given order, then the rest by falling count with
    ties in code-point order, then pinned-last levels in the given order. The window runs over
    one row per distinct level, which the caller's value domain keeps small.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    first_pos = F.array_position(F.array(*[F.lit(v) for v in pin_first]), F.col(col)) if pin_first else F.lit(0)
    last_pos = F.array_position(F.array(*[F.lit(v) for v in pin_last]), F.col(col)) if pin_last else F.lit(0)
    tier = F.when(first_pos > 0, F.lit(0)).when(last_pos > 0, F.lit(2)).otherwise(F.lit(1))
    order = Window.orderBy(tier, F.when(tier == 0, first_pos).when(tier == 2, last_pos).otherwise(F.lit(0)),
                           F.col("_n").desc(), F.col(col).cast("binary"))
    return counts.select(col, F.row_number().over(order).cast("int").alias("level_rank"))
