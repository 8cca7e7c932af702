"""Descriptive summaries: exact quartiles, set combinations, exclusive set regions, summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def quartiles(df: DataFrame, groups: Sequence[str], value: str, skeleton: DataFrame | None = None) -> DataFrame:
    """Per group: n non-NULL values, q1, median, q3 and iqr with linear interpolation at 1 + p(n - 1).

    ``percentile`` is exact and keeps one counter per distinct value, so memory follows the
    number of distinct values (days, here), not of rows. ``skeleton`` lists groups that must
    appear even when empty (with n 0 and NULL quartiles).
    """
    stats = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(value), QUARTILES).alias("_q"))
    if skeleton is not None:
        stats = skeleton.join(stats, list(groups), "left")
    return stats.select(
        *groups, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"))


def set_combinations(memberships: DataFrame, entity: str, label: str, sep: str = " & ") -> DataFrame:
    """Entities per exact combination of labels: ``(routes, n_trials)``-style counts.

    Each entity's label set is small (bounded by the label domain), so collecting it per
    entity is safe; the count per combination is a second, partial aggregation.
    """
    sets = memberships.groupBy(entity).agg(F.array_join(F.array_sort(F.collect_set(label)), sep).alias("combo"))
    return sets.groupBy("combo").agg(F.count(F.lit(1)).alias("n"))


def exclusive_regions(memberships: DataFrame, entity: str, label: str, labels: Sequence[str],
                      flag_names: Sequence[str], spark: SparkSession) -> DataFrame:
    """Size and share of every exclusive region of the label sets, empty regions included.

    Each entity gets a bit mask of its labels (``bit_or``); masks are counted and joined to the
    ``2**k - 1`` non-empty patterns so that empty regions appear with n 0.
    """
    bits = F.lit(0)
    for i, name in enumerate(labels):
        bits = F.when(F.col(label) == name, F.lit(1 << i)).otherwise(bits)
    masks = memberships.where(F.col(label).isin(list(labels))).groupBy(entity).agg(
        F.bit_or(bits).alias("mask"))
    counts = masks.groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    patterns = spark.range(1, 2 ** len(labels)).select(F.col("id").cast("int").alias("mask"))
    regions = patterns.join(counts, "mask", "left").fillna(0, ["n"])
    # The pattern table has 2**k - 1 rows, so a window over all of it is tiny.
    out = regions.withColumn("_union", F.sum("n").over(Window.partitionBy()))
    return out.select(
        *[((F.col("mask").bitwiseAND(F.lit(1 << i))) != 0).alias(flag) for i, flag in enumerate(flag_names)],
        F.col("n").cast("long").alias("n"),
        F.when(F.col("_union") > 0, F.lit(100.0) * F.col("n") / F.col("_union")).alias("pct"))
