"""Sensitivity analyses: alternative completion dates, excluded results and excluded trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.config import StudyConfig
from pubtrace.operators.funnel import screening_funnel
from pubtrace.operators.relational import exists_flag
from pubtrace.plans.cohort import main_type
from pubtrace.plans.results import NO_TRN

# Candidate completion-date sources, in tie-break preference order.
COMPLETION_SOURCES = ("auto", "manual", "publication")


def latest_completion(cohort_trials: DataFrame, results: DataFrame, included: DataFrame,
                      config: StudyConfig) -> DataFrame:
    """Reporting rate when each trial's completion is its latest known completion date.

    Candidates are the registry and manual dates of cohort trials (NULLs included) and the
    completion dates stated in any linked publication (any id, NULL id being one group). An id
    with any NULL candidate is dropped. One partial aggregation per id picks the winner.
    """
    cands = (cohort_trials.select("id", F.col("rcd_auto").alias("d"), F.lit(1).alias("src"))
             .unionByName(cohort_trials.select("id", F.col("rcd_manual").alias("d"), F.lit(2).alias("src")))
             .unionByName(results.where(F.col("date_completion").isNotNull())
                          .select("id", F.col("date_completion").alias("d"), F.lit(3).alias("src"))))
    # Latest date first; among equal dates the preferred (smaller) source wins.
    best = F.max(F.struct(F.col("d"), (-F.col("src")).alias("neg_src")))
    per_id = cands.groupBy("id").agg(best.alias("_best"), F.count_if(F.col("d").isNull()).alias("_nulls")) \
        .where(F.col("_nulls") == 0) \
        .select("id", F.col("_best.d").alias("latest"), (-F.col("_best.neg_src")).alias("src"))
    flagged = exists_flag(per_id, included, "id", "has_result")
    complete = F.col("latest") <= F.lit(config.completed_by)
    out = flagged.agg(
        *[F.count_if(F.col("src") == i + 1).alias(f"n_latest_{name}") for i, name in enumerate(COMPLETION_SOURCES)],
        F.count_if(complete).alias("n_trials_complete"),
        F.count_if(complete & F.col("has_result")).alias("n_trials_complete_w_results"))
    return out.withColumn("p_trials_complete_w_results",
                          F.try_divide(F.col("n_trials_complete_w_results").cast("double"),
                                       F.col("n_trials_complete").cast("double")))


def trial_facts(trials: DataFrame, cohort: DataFrame) -> DataFrame:
    """``(id, rcd_auto, in_cohort)`` of every trial: what the exclusion checks ask about a result's trial."""
    return trials.select("id", "rcd_auto") \
        .join(cohort.select("id", F.lit(True).alias("in_cohort")), "id", "left") \
        .withColumn("in_cohort", F.coalesce(F.col("in_cohort"), F.lit(False)))


def excluded_results(results: DataFrame, config: StudyConfig) -> tuple[DataFrame, DataFrame]:
    """Funnel explaining why found results are outside the per-protocol set: ``(counts, unexplained)``.

    ``results`` carry the facts of their trial (``trial_facts``), NULL where they have none.
    """
    included_rule = F.col("in_cohort") & (F.col("date_publication") <= F.lit(config.publication_cutoff)) \
        & main_type(F.col("pub_type"))
    criteria = [
        ("is_pub_main", main_type(F.col("pub_type"))),
        ("not_in_pp_analysis", ~F.coalesce(included_rule, F.lit(False))),
        ("has_trn", F.col("trn") != F.lit(NO_TRN)),
        ("has_cd", F.col("rcd_auto").isNotNull()),
        ("has_cd_pp", F.col("rcd_auto") <= F.lit(config.completed_by)),
        ("has_pub_date", F.col("date_publication").isNotNull()),
        ("has_pub_date_pp", F.col("date_publication") <= F.lit(config.publication_cutoff)),
    ]
    counts, survivors = screening_funnel(results, criteria, total_name="all_results")
    return counts, survivors.drop("in_cohort")


def excluded_cross_registrations(trials: DataFrame, dedup_registrations: DataFrame) -> DataFrame:
    """Registrations of eligible trials that failed the completion cutoff (a missing date fails)."""
    failed = trials.where(F.col("is_eligible_study").eqNullSafe(True) & F.col("is_rcd_cutoff_1").eqNullSafe(False))
    return dedup_registrations.join(failed.select("id"), "id", "left_semi")


def cross_registration_counts(excluded: DataFrame) -> DataFrame:
    """Rows with more than one registration number, and the distinct trials among them."""
    multi = excluded.where(F.col("n_trn") > 1)
    return multi.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_trials"))
