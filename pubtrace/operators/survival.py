"""Time-to-event statistics: product-limit curves, risk tables and medians.

Subjects are first reduced to one row per (stratum, distinct time) with event and censoring
counts; every running quantity is a window over that compact table, whose size is bounded
by the number of distinct times (days), not by the number of subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959964  # two-sided 95% normal quantile used for the confidence band


def event_counts(subjects: DataFrame, strata: Sequence[str], time: str = "time",
                 event: str = "event") -> DataFrame:
    """One row per (strata..., time): ``n_event``, ``n_censor`` and ``n_at_time``."""
    return subjects.groupBy(*strata, time).agg(
        F.count_if(F.col(event)).alias("n_event"),
        F.count_if(~F.col(event)).alias("n_censor"),
        F.count(F.lit(1)).alias("n_at_time"))


def kaplan_meier(subjects: DataFrame, strata: Sequence[str] = (), time: str = "time",
                 event: str = "event", z: float = Z_95) -> DataFrame:
    """Product-limit estimate per stratum with Greenwood log-scale band.

    ``subjects`` has one row per subject: strata, an integer ``time`` and a boolean ``event``;
    rows with NULL time must be removed by the caller. Output columns: strata, time, n_risk,
    n_event, n_censor, surv, cum_incidence, std_err, lower, upper. Once ``surv`` reaches 0 the
    variance is undefined and std_err, lower and upper are NULL.
    """
    counts = event_counts(subjects, strata, time, event)
    by_time_desc = Window.partitionBy(*strata).orderBy(F.col(time).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = Window.partitionBy(*strata).orderBy(time) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("n_risk", F.sum("n_at_time").over(by_time_desc))
    # Greenwood term d / (n (n - d)); undefined (NULL) when every subject at risk has the event.
    term = F.try_divide(F.col("n_event").cast("double"),
                        (F.col("n_risk") * (F.col("n_risk") - F.col("n_event"))).cast("double"))
    curve = (at_risk
             .withColumn("_term", term)
             .withColumn("surv", F.product(F.lit(1.0) - F.col("n_event") / F.col("n_risk")).over(running))
             .withColumn("_undefined", F.max(F.col("_term").isNull().cast("int")).over(running))
             .withColumn("_se_log", F.when(F.col("_undefined") == 0, F.sqrt(F.sum("_term").over(running)))))
    band_ok = (F.col("surv") > 0) & F.col("_se_log").isNotNull()
    return curve.select(
        *strata, F.col(time).cast("int").alias(time),
        F.col("n_risk").cast("long").alias("n_risk"),
        F.col("n_event").cast("long").alias("n_event"),
        F.col("n_censor").cast("long").alias("n_censor"),
        "surv",
        (F.lit(1.0) - F.col("surv")).alias("cum_incidence"),
        F.when(band_ok, F.col("surv") * F.col("_se_log")).alias("std_err"),
        F.when(band_ok, F.col("surv") * F.exp(-z * F.col("_se_log"))).alias("lower"),
        F.when(band_ok, F.least(F.col("surv") * F.exp(z * F.col("_se_log")), F.lit(1.0))).alias("upper"),
    )


def median_time(curve: DataFrame, strata: Sequence[str] = (), time: str = "time") -> DataFrame:
    """First time each curve reaches 0.5 or below; NULL when it never does."""
    return curve.groupBy(*strata).agg(F.min(F.when(F.col("surv") <= 0.5, F.col(time))).alias("median_time"))


def risk_table(subjects: DataFrame, strata: Sequence[str] = (), step: int = 30,
               time: str = "time", event: str = "event") -> DataFrame:
    """Numbers at risk, cumulative events and censorings at marks 0, step, 2*step, ... per stratum.

    Marks run up to each stratum's largest time. Each subject is binned to the last mark at or
    before its time (it is at risk there and at all earlier marks) and to the first mark at or
    after it (its event or censoring counts from there on); running sums over the marks finish
    the job, so there is no range join.
    """
    t = F.col(time)
    floor_mark = F.floor(t / step) * step
    ceil_mark = F.ceil(t / step) * step
    risk_part = subjects.groupBy(*strata, floor_mark.cast("int").alias("mark")).agg(
        F.count(F.lit(1)).alias("_risk"), F.lit(0).cast("long").alias("_ev"), F.lit(0).cast("long").alias("_cen"))
    done_part = subjects.groupBy(*strata, ceil_mark.cast("int").alias("mark")).agg(
        F.lit(0).cast("long").alias("_risk"), F.count_if(F.col(event)).alias("_ev"),
        F.count_if(~F.col(event)).alias("_cen"))
    marks = subjects.groupBy(*strata).agg(F.max(t).alias("_max")) \
        .select(*strata, F.explode(F.sequence(F.lit(0), F.floor(F.col("_max") / step).cast("int") * step,
                                              F.lit(step))).alias("mark")) \
        .select(*strata, "mark", F.lit(0).cast("long").alias("_risk"), F.lit(0).cast("long").alias("_ev"),
                F.lit(0).cast("long").alias("_cen"))
    per_mark = marks.unionByName(risk_part).unionByName(done_part) \
        .groupBy(*strata, "mark").agg(F.sum("_risk").alias("_risk"), F.sum("_ev").alias("_ev"),
                                      F.sum("_cen").alias("_cen"))
    up = Window.partitionBy(*strata).orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*strata).orderBy(F.col("mark").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_mark.select(*strata, "mark",
                          F.sum("_risk").over(down).alias("n_risk"),
                          F.sum("_ev").over(up).alias("cum_events"),
                          F.sum("_cen").over(up).alias("cum_censored"))
    # Keep only real marks: non-negative and not beyond the stratum's last time (NULL is a stratum).
    real = marks.select(*[F.col(c).alias(f"_m_{c}") for c in strata], F.col("mark").alias("_m_mark"))
    cond = [out["mark"] == real["_m_mark"]] + [out[c].eqNullSafe(real[f"_m_{c}"]) for c in strata]
    return out.join(real, cond, "left_semi").select(
        *strata, F.col("mark").cast("int").alias("mark"), F.col("n_risk").cast("long").alias("n_risk"),
        F.col("cum_events").cast("long").alias("cum_events"),
        F.col("cum_censored").cast("long").alias("cum_censored"))
