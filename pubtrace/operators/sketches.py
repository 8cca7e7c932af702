"""Frequency summaries for very large, skewed key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, share: float, count_name: str = "n") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counting is a partial (map-side combined) aggregation, so a key holding a third of all rows
    costs one counter per task, not a hot shuffle partition. Counts are exact, which is within
    any error allowance; only the total row count, a single number, reaches the driver.
    """
    total = df.count()
    threshold = share * total
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) >= F.lit(threshold))
