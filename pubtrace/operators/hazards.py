"""Proportional-hazards regression on subjects with a time, an event flag and numeric terms.

Newton's method on the partial likelihood with Efron's treatment of tied events. Each step is one Spark job:
subjects are summed per distinct time, running sums over the times give what is at risk, and only the score
vector and the information matrix, whose sizes depend on the number of terms alone, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubtrace.operators.survival import Z_95
from pubtrace.session import materialize

STEPS = 100
NEAR = 1e-9  # largest change of a standardized coefficient in the last step
FLAT = 1e-9  # information below this share of the largest means that some direction has no maximum


def _likelihood(subjects: DataFrame, coef: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, its gradient and the observed information at ``coef``."""
    k = range(len(coef))
    pairs = [(i, j) for i in k for j in k if i <= j]
    x = [F.col(f"x{i}") for i in k]
    score = sum((F.lit(float(b)) * x[i] for i, b in enumerate(coef)), F.lit(0.0))
    weight, event = F.col("weight"), F.col("event")
    at_risk = {"w": weight} | {f"w{i}": weight * x[i] for i in k} | {f"w{i}_{j}": weight * x[i] * x[j] for i, j in pairs}
    times = subjects.withColumn("weight", F.exp(score)).groupBy("time").agg(
        F.count_if(event).alias("events"),
        *[F.sum(F.when(event, x[i])).alias(f"x{i}") for i in k],
        *[F.sum(v).alias(n) for n, v in at_risk.items()],
        *[F.sum(F.when(event, v)).alias(f"tied_{n}") for n, v in at_risk.items()])
    # One row per distinct time (days, in a study), whatever the number of subjects.
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    times = times.select("time", "events", *[f"x{i}" for i in k], *[F.sum(n).over(later).alias(n) for n in at_risk],
                         *[f"tied_{n}" for n in at_risk]).where("events > 0").repartition("time")
    # The i-th of d tied events leaves the tied subjects at risk with a share of 1 - i/d.
    each = times.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("events") - 1)))
    left = {n: F.col(n) - F.col("i") / F.col("events") * F.col(f"tied_{n}") for n in at_risk}
    mean = [left[f"w{i}"] / left["w"] for i in k]
    once = [F.when(F.col("i") == 0, x[i]).otherwise(0.0) for i in k]
    sums = each.agg(
        F.sum(sum((F.lit(float(b)) * once[i] for i, b in enumerate(coef)), F.lit(0.0)) - F.log(left["w"])).alias("value"),
        *[F.sum(once[i] - mean[i]).alias(f"g{i}") for i in k],
        *[F.sum(left[f"w{i}_{j}"] / left["w"] - mean[i] * mean[j]).alias(f"h{i}_{j}") for i, j in pairs]).first()
    gradient = np.array([sums[f"g{i}"] for i in k], float)
    information = np.array([[sums[f"h{min(i, j)}_{max(i, j)}"] for j in k] for i in k], float)
    return (math.nan if sums["value"] is None else sums["value"]), gradient, information


def _maximum(subjects: DataFrame, n_terms: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The coefficients that maximize the likelihood and their covariance; None without a single finite maximum.

    Where the likelihood keeps rising along some direction the steps never shrink and the information fades, and where
    it is constant along one there is no information from the start. Both end at ``FLAT``.
    """
    coef = np.zeros(n_terms)
    value, gradient, information = _likelihood(subjects, coef)
    for _ in range(STEPS):
        if not np.isfinite(information).all():
            return None
        strength = np.linalg.eigvalsh(information)
        if strength[0] <= FLAT * max(strength[-1], 1.0):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < NEAR:
            return coef + step, np.linalg.inv(information)
        while True:
            found = _likelihood(subjects, coef + step)
            if np.isfinite(found[0]) and found[0] >= value - 1e-9 * (1 + abs(value)):
                break
            step = step / 2
        coef = coef + step
        value, gradient, information = found
    return None


def proportional_hazards(subjects: DataFrame, terms: Sequence[str], time: str = "time", event: str = "event",
                         z: float = Z_95) -> DataFrame:
    """One row per term: ``term, coef, hazard_ratio, std_err, lower, upper, n_subjects, n_events``.

    Subjects with NULL in their time, event or a term are left out. All estimates are NULL when the likelihood has no
    single finite maximum: without events, with terms that determine each other, or with a term that separates events
    from the subjects at risk.
    """
    rows = subjects.select(F.col(time).cast("double").alias("time"), F.col(event).alias("event"),
                           *[F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms)]).dropna()
    k = range(len(terms))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("events"), *[F.avg(f"x{i}").alias(f"mean{i}") for i in k],
                     *[F.stddev_pop(f"x{i}").alias(f"sd{i}") for i in k]).first()
    spread = np.array([total[f"sd{i}"] or 0.0 for i in k])
    best = None
    if total["events"] and (spread > 0).all():
        even = rows.select("time", "event", *[((F.col(f"x{i}") - total[f"mean{i}"]) / total[f"sd{i}"]).alias(f"x{i}") for i in k])
        best = _maximum(materialize(even, "subjects", columnar=False), len(terms))
    out = []
    for i, term in enumerate(terms):
        estimates = [None] * 5
        if best:
            coef, error = float(best[0][i] / spread[i]), float(math.sqrt(best[1][i, i]) / spread[i])
            estimates = [coef, math.exp(coef), error, math.exp(coef - z * error), math.exp(coef + z * error)]
        out.append((term, *estimates, total["n"], total["events"]))
    return subjects.sparkSession.createDataFrame(
        out, "term string, coef double, hazard_ratio double, std_err double, lower double, upper double, n_subjects long, n_events long")
