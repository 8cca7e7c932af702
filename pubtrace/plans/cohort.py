"""Analysis cohort, per-protocol results and reporting rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubtrace.config import StudyConfig
from pubtrace.functions.logic import lacks_all
from pubtrace.functions.values import parse_decimal
from pubtrace.operators.funnel import screening_funnel
from pubtrace.operators.skew import salted_join

# Screening criteria in the order they are applied.
SCREENING_CRITERIA = ("is_reg_2020", "is_intervention", "is_not_withdrawn", "is_rcd_cutoff_1",
                      "is_clinical_trial_manual", "is_covid_manual", "is_not_withdrawn_manual", "is_not_dupe")


def screen_trials(trials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the screening funnel over flagged, de-duplicated trials: ``(counts, cohort rows)``."""
    staged = trials.withColumn("is_not_dupe", ~F.col("is_dupe"))
    criteria = [(name, F.col(name)) for name in SCREENING_CRITERIA]
    return screening_funnel(staged, criteria, total_name="ictrp_all")


def cohort_view(survivors: DataFrame) -> DataFrame:
    """The cohort's published columns; enrollment read as a number only when it is one."""
    return survivors.select("id", "trialid", "rcd_auto",
                            parse_decimal(F.col("target_enrollment")).alias("target_enrollment"))


def main_type(pub_type: Column) -> Column:
    """A main (full or summary) publication: the type mentions neither 'other' nor 'interim'."""
    return lacks_all(pub_type, ["other", "interim"])


def per_protocol(results: DataFrame, cohort: DataFrame, cutoff, hot: list = ()) -> DataFrame:
    """Results of cohort trials published on or before ``cutoff`` with a main publication type."""
    in_cohort = salted_join(results, cohort.select(F.col("id").alias("_cohort_id")), "id", "_cohort_id",
                            "left_semi", list(hot))
    return in_cohort.where((F.col("date_publication") <= F.lit(cutoff)) & main_type(F.col("pub_type")))


def rate(trials: DataFrame, results: DataFrame, id_col: str = "id") -> DataFrame:
    """One row: trials, result rows, trials with a result and their share.

    Both inputs are tagged and unioned so one aggregation answers everything: no join of
    one-row tables, and the distinct count is a distributed two-phase aggregate.
    """
    tagged = trials.select(F.col(id_col).alias("_t"), F.lit(None).cast("string").alias("_r"),
                           F.lit(None).cast("string").alias("_pt")) \
        .unionByName(results.select(F.lit(None).cast("string").alias("_t"), F.col(id_col).alias("_r"),
                                    F.col("pub_type").alias("_pt") if "pub_type" in results.columns
                                    else F.lit(None).cast("string").alias("_pt")))
    out = tagged.agg(
        F.count("_t").alias("n_trials"),
        F.count(F.when(F.col("_t").isNull(), F.lit(1))).alias("n_results"),
        F.count_if(F.col("_pt").contains("interim")).alias("n_interim_results"),
        F.count_distinct("_r").alias("n_trials_w_results"))
    return out.withColumn("p_trials_w_results",
                          F.try_divide(F.col("n_trials_w_results").cast("double"), F.col("n_trials").cast("double")))


def reporting_rate(cohort: DataFrame, included: DataFrame) -> DataFrame:
    """Cohort size, per-protocol result rows, trials with results and their share."""
    r = rate(cohort, included)
    return r.select(F.col("n_trials").alias("n_cohort"), "n_results", "n_trials_w_results", "p_trials_w_results")


def sensitivity_scenarios(cohort_trials: DataFrame, results: DataFrame, config: StudyConfig,
                          hot: list = ()) -> DataFrame:
    """The reporting rate under a study-completion cutoff, with interim results, and with longer follow-up.

    The results are read once: one aggregation per trial counts its rows under each scenario, and one over the
    trials sums them up.
    """
    published, kind = F.col("date_publication"), F.col("pub_type")
    early = published <= F.lit(config.publication_cutoff)
    counted = {"scd_cutoff": early & main_type(kind), "interim": early, "follow_up_3mo": main_type(kind)}
    candidates = salted_join(results, cohort_trials.select(F.col("id").alias("_cohort_id")), "id", "_cohort_id", "left_semi",
                             list(hot)).where((published <= F.lit(max(config.publication_cutoff, config.followup_cutoff))) & lacks_all(kind, ["other"]))
    counted["follow_up_3mo"] &= published <= F.lit(config.followup_cutoff)
    per_trial = candidates.groupBy("id").agg(
        *[F.count_if(rule).alias(name) for name, rule in counted.items()],
        *[F.count_if(rule & kind.contains("interim")).alias(f"{name}_interim") for name, rule in counted.items()])
    trials = cohort_trials.select("id", "scd_auto").join(per_trial, "id", "left")
    completed = F.coalesce(F.col("scd_auto") < F.lit(config.completed_before), F.lit(False))

    def total(name: str, trial: Column) -> list[Column]:
        n = F.when(trial, F.coalesce(F.col(name), F.lit(0))).otherwise(0)
        return [F.count_if(trial).alias(f"{name}_trials"), F.coalesce(F.sum(n), F.lit(0)).alias(f"{name}_results"),
                F.coalesce(F.sum(F.when(trial, F.col(f"{name}_interim"))), F.lit(0)).alias(f"{name}_interims"), F.count_if(n > 0).alias(f"{name}_found")]

    sums = trials.agg(*[c for name in counted for c in total(name, completed if name == "scd_cutoff" else F.lit(True))])
    rows = sums.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("scenario"), F.col(f"{name}_trials").alias("n_trials"), F.col(f"{name}_results").alias("n_results"),
        F.col(f"{name}_interims").alias("n_interim_results"), F.col(f"{name}_found").alias("n_trials_w_results")) for name in counted])))
    return rows.withColumn("p_trials_w_results", F.try_divide(F.col("n_trials_w_results").cast("double"), F.col("n_trials").cast("double")))


def group_rate(trials: DataFrame, included: DataFrame, group: Column, group_name: str) -> DataFrame:
    """Reporting rate per group of cohort trials (NULL is a group of its own)."""
    with_results = included.select(F.col("id").alias("_rid")).distinct()
    flagged = trials.join(with_results, trials["id"] == with_results["_rid"], "left")
    return flagged.groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count("_rid").alias("n_trials_w_results")).withColumn(
        "p_trials_w_results", F.col("n_trials_w_results") / F.col("n_trials"))
