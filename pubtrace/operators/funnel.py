"""Screening funnel: ordered criteria, counted among survivors, in a single pass.

Each row is tagged with the first criterion it does not pass (FALSE or NULL) and the value
there; one small ``groupBy`` over that tag gives every step's failures, and running sums
over the (criteria-sized) count table give the passes. No step re-scans the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STEP = "_funnel_step"
_VALUE = "_funnel_value"


def _first_failure(criteria: Sequence[tuple[str, Column]]) -> tuple[Column, Column]:
    step = F.lit(len(criteria) + 1)
    value = F.lit(True)
    # Build from the last criterion backwards so the earliest failing one wins.
    for i in range(len(criteria), 0, -1):
        cond = criteria[i - 1][1]
        step = F.when(cond.eqNullSafe(True), step).otherwise(F.lit(i))
        value = F.when(cond.eqNullSafe(True), value).otherwise(cond)
    return step, value


def screening_funnel(df: DataFrame, criteria: Sequence[tuple[str, Column]],
                     total_name: str = "all") -> tuple[DataFrame, DataFrame]:
    """Apply ``criteria`` in order; return ``(counts, survivors)``.

    ``counts`` has columns ``name, value, n``: first a total row (``total_name``, TRUE, all rows),
    then for each criterion one row per value it takes among the rows that passed every earlier
    criterion. Values that never occur have no row. ``survivors`` are the rows TRUE on every
    criterion.
    """
    spark = df.sparkSession
    step, value = _first_failure(criteria)
    tagged = df.select(step.alias(_STEP), value.cast("boolean").alias(_VALUE))
    fails = tagged.groupBy(_STEP, _VALUE).agg(F.count(F.lit(1)).alias("n"))

    k = len(criteria)
    names = spark.createDataFrame([(i + 1, name) for i, (name, _) in enumerate(criteria)],
                                  T.StructType([T.StructField(_STEP, T.IntegerType()),
                                                T.StructField("name", T.StringType())]))
    per_step = fails.groupBy(_STEP).agg(F.sum("n").alias("_n_step"))
    # Rows still in the funnel after step i = rows whose first failure comes later.
    later = Window.orderBy(F.col(_STEP).desc()).rowsBetween(Window.unboundedPreceding, -1)
    skeleton = names.unionByName(spark.createDataFrame([(k + 1, None)], names.schema)) \
        .join(per_step, _STEP, "left").fillna(0, ["_n_step"])
    passed = skeleton.withColumn("n", F.coalesce(F.sum("_n_step").over(later), F.lit(0))) \
        .where(F.col(_STEP) <= k).select(_STEP, "name", F.lit(True).alias("value"), "n")
    failed = fails.where(F.col(_STEP) <= k).join(names, _STEP).select(_STEP, "name", F.col(_VALUE).alias("value"), "n")
    total = per_step.agg(F.sum("_n_step").alias("n")).select(
        F.lit(0).alias(_STEP), F.lit(total_name).alias("name"), F.lit(True).alias("value"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    counts = (total.unionByName(passed).unionByName(failed)
              .where((F.col(_STEP) == 0) | (F.col("n") > 0))
              .orderBy(_STEP, F.col("value").desc_nulls_last())
              .select("name", "value", F.col("n").cast("long").alias("n")))
    survivors = df.where(_all_pass([c for _, c in criteria]))
    return counts, survivors


def _all_pass(conds: Sequence[Column]) -> Column:
    out = None
    for cond in conds:
        term = cond.eqNullSafe(True)
        out = term if out is None else (out & term)
    return out


def funnel_report(counts: DataFrame, spark: SparkSession, steps: Sequence[str]) -> DataFrame:
    """Per step: passed, excluded (FALSE) and unknown (NULL) counts, 0 when absent."""
    names = spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)], "step int, name string")
    wide = counts.groupBy("name").agg(
        F.sum(F.when(F.col("value"), F.col("n"))).alias("n_passed"),
        F.sum(F.when(~F.col("value"), F.col("n"))).alias("n_excluded"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_unknown"))
    return names.join(wide, "name", "left").select(
        "step", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ("n_passed", "n_excluded", "n_unknown")]).orderBy("step")
