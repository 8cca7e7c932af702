"""Trials table: platform records with surrogate ids, their earliest registry scrape, the
manual screening record, and the eligibility flags used by the screening funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.config import StudyConfig
from pubtrace.functions.identifiers import trial_join_key
from pubtrace.functions.logic import all_true, before, contains_any, in_list
from pubtrace.operators.relational import first_per_key
from pubtrace.operators.sequence import prefixed_ids

SCRAPE_COLUMNS = ("trial_status", "pcd", "scd_auto", "rcd_auto", "tabular_results",
                  "potential_other_results", "scraped_at")


def distinct_records(ictrp: DataFrame) -> DataFrame:
    """Platform records with whole-row repeats counted once (copies share their ``index``)."""
    return ictrp.dropDuplicates(["index"])


def surrogate_ids(ictrp: DataFrame) -> DataFrame:
    """``(index, id)``: ``tri`` plus the 1-based rank of ``index``, padded to five digits, gapless."""
    return prefixed_ids(ictrp.select("index").distinct(), "index", "tri").select("index", "id")


def trial_keys(ictrp: DataFrame) -> DataFrame:
    """``(id, trialid)`` of every platform record."""
    return distinct_records(ictrp).select("index", "trialid").join(surrogate_ids(ictrp), "index").select("id", "trialid")


def earliest_scrapes(scrapes: DataFrame) -> DataFrame:
    """The earliest scrape of every registry number, renamed to the trials table's names."""
    renamed = scrapes.select(
        "trial_id", "trial_status", "pcd", F.col("scd").alias("scd_auto"),
        F.col("relevant_comp_date").alias("rcd_auto"), "tabular_results", "potential_other_results",
        "scraped_at")
    return first_per_key(renamed, ["trial_id"], ["scraped_at"])


def manual_screening(manual_trials: DataFrame) -> DataFrame:
    """Manual record columns as they appear on the trials table (clashes get ``_manual``)."""
    return manual_trials.drop("source_register").withColumnsRenamed(
        {"rcd": "rcd_manual", "scd": "scd_manual"})


def assemble_trials(ictrp: DataFrame, scrapes: DataFrame, manual_trials: DataFrame,
                    ids: DataFrame | None = None) -> DataFrame:
    """One row per platform record with every input column.

    EU platform numbers carry an ``EUCTR`` prefix and country suffix the registry pages lack,
    so the scrape join uses a normalized temporary key. Several records may share a scrape. Numbers are
    looked up without the records' other columns, which only the last join, by ``index``, moves.
    """
    ids = ids if ids is not None else surrogate_ids(ictrp)
    found = distinct_records(ictrp.select("index", "trialid")).join(ids, "index").withColumn("_scrape_key", trial_join_key(F.col("trialid")))
    scrape = earliest_scrapes(scrapes).withColumnRenamed("trial_id", "_scrape_key") \
        .withColumn("registry_scraped", F.lit(True))
    found = found.join(scrape, "_scrape_key", "left").drop("_scrape_key")
    found = found.join(manual_screening(manual_trials), "trialid", "left").drop("trialid")
    trials = distinct_records(ictrp).join(found, "index")
    lead = ["id", "index", "trialid", "source_register"]
    return trials.select(*lead, *[c for c in trials.columns if c not in lead])


def eligibility_flags(trials: DataFrame, config: StudyConfig) -> DataFrame:
    """Add the screening flags (three-valued: NULL inputs give NULL unless the rule decides)."""
    withdrawn_status = (F.coalesce(F.col("trial_status") != "Withdrawn", F.lit(True))
                        & F.coalesce(F.col("recruitment_status") != "Withdrawn", F.lit(True)))
    flags = trials.withColumns({
        "is_intervention": in_list(F.col("study_type"), ["Interventional", "Prevention"]),
        "is_reg_2020": F.col("date_registration") >= F.lit(config.registered_from),
        "is_not_withdrawn": ~contains_any(F.col("public_title"), ["Cancelled", "Retracted due to"])
        & withdrawn_status,
    })
    flags = flags.withColumns({
        "is_eligible_study": all_true(F.col("is_intervention"), F.col("is_reg_2020"), F.col("is_not_withdrawn")),
        "is_rcd_cutoff_1": before(F.col("rcd_auto"), config.completed_before, null_as=False),
        "has_auto_reg_results_cutoff_1": (F.col("tabular_results") == 1) | (F.col("potential_other_results") == 1),
        "is_clinical_trial_manual": F.col("clinical_trial"),
        "is_covid_manual": F.col("covid"),
        "is_not_withdrawn_manual": ~F.col("withdrawn"),
        "is_rcd_cutoff_1_manual": before(F.col("rcd_manual"), config.completed_before),
    })
    return flags.withColumns({
        "is_searched_cutoff_1": F.col("is_eligible_study")
        & (F.col("is_rcd_cutoff_1") | F.col("has_auto_reg_results_cutoff_1")),
        "is_analysis_pop_cutoff_1": all_true(
            F.col("is_eligible_study"), F.col("is_rcd_cutoff_1"), F.col("is_clinical_trial_manual"),
            F.col("is_covid_manual"), F.col("is_not_withdrawn_manual")),
    })


FLAG_COLUMNS = ("is_intervention", "is_reg_2020", "is_not_withdrawn", "is_eligible_study", "is_rcd_cutoff_1",
                "has_auto_reg_results_cutoff_1", "is_searched_cutoff_1", "is_clinical_trial_manual",
                "is_covid_manual", "is_not_withdrawn_manual", "is_rcd_cutoff_1_manual",
                "is_analysis_pop_cutoff_1")


def key_violations(ictrp: DataFrame) -> DataFrame:
    """Whole rows stored more than once, and ``(trialid, source_register)`` keys held by several records.

    Comparison is exact, with NULL equal to NULL (grouping treats NULLs as one value).
    """
    whole = (ictrp.groupBy(*ictrp.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.lit("whole_row").alias("kind"), "index", "trialid", "source_register", "n"))
    keys = (ictrp.distinct().groupBy("trialid", "source_register").agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select(F.lit("key").alias("kind"), F.lit(None).cast("long").alias("index"),
                    "trialid", "source_register", "n"))
    return whole.unionByName(keys)


def assert_unique_key(trials: DataFrame, keys=("trialid", "source_register")) -> None:
    """Stop the build when a key repeats (runs as an action so it cannot be optimized away)."""
    repeats = trials.groupBy(*keys).count().where("count > 1")
    if not repeats.isEmpty():
        sample = [tuple(r[k] for k in keys) for r in repeats.limit(5).collect()]
        raise ValueError(f"trials repeat on {keys}: {sample}")
