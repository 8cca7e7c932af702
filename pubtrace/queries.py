"""Named jobs over a folder of the study's raw tables.

Every function takes ``(spark, data_dir)`` (the folder holding ``ictrp_trials.parquet`` and
the other inputs) and returns a lazy DataFrame with the job's published columns.
"""

from __future__ import annotations

import uuid
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubtrace.config import MAIN_ROUTES
from pubtrace.functions.identifiers import registry_of
from pubtrace.operators import sketches, survival
from pubtrace.operators.funnel import funnel_report
from pubtrace.operators.hazards import proportional_hazards
from pubtrace.operators.relational import update_rows
from pubtrace.operators.sequence import number_rows
from pubtrace.plans import build, checks, dedup, exports, model, publications, registrations, report, sensitivity, survey, timing, trials
from pubtrace.plans import cohort as cohort_plan
from pubtrace.plans import results as results_plan
from pubtrace.plans.study import Study
from pubtrace.session import materialize, output_root
from pubtrace.sources.files import input_fingerprint
from pubtrace.sources.tables import MANUAL_RESULTS, REGISTRY_SCRAPES, RESULT_COLUMNS, SCHEMAS, SEARCH_RESPONSES
from pubtrace.streaming import jobs as streams

_STUDIES: dict[tuple[str, str], tuple[str, Study]] = {}


def study(spark: SparkSession, data_dir: str) -> Study:
    """The ``Study`` of ``data_dir`` for this session, built once for the same input files, so jobs share plans.

    The inputs' times are UTC, so the session time zone is set to UTC for parsing and casts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    key = (spark.sparkContext.applicationId, data_dir)
    files = input_fingerprint(spark, data_dir, SCHEMAS)
    if key not in _STUDIES or _STUDIES[key][0] != files:
        _STUDIES[key] = files, Study.load(spark, data_dir)
    return _STUDIES[key][1]


RESULT_OUT = ("id", "trn", *RESULT_COLUMNS)


# --- trials ---------------------------------------------------------------------------------
def trial_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless ``tri00001``-style ids in platform record order."""
    return study(spark, data_dir).trial_ids


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform records joined to their earliest registry scrape and manual screening record.

    Stops with an error when a (trialid, source_register) key repeats after the joins; whole-row
    repeats of the platform extract are reported by ``trial_key_violations``.
    """
    t = study(spark, data_dir).trials
    trials.assert_unique_key(t)
    return t.select("id", "index", "trialid", "source_register", "trial_status", "rcd_auto", "scd_auto",
                    "tabular_results", "potential_other_results", "registry_scraped", "clinical_trial",
                    "covid", "withdrawn", "rcd_manual", "scd_manual")


def trial_eligibility_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening flags of every trial."""
    return study(spark, data_dir).trials.select("id", *trials.FLAG_COLUMNS)


def trial_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform rows stored twice and (trialid, source_register) keys held by several records."""
    return trials.key_violations(study(spark, data_dir).inputs.ictrp_trials)


# --- registrations --------------------------------------------------------------------------
def build_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registration number of each trial."""
    return study(spark, data_dir).registrations


def ictrp_cross_registration_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform cross-registration lists split into positioned rows."""
    return registrations.cross_registration_list(trials.distinct_records(study(spark, data_dir).inputs.ictrp_trials))


def manual_cross_registration_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered registration slots of the manual screening table as rows."""
    return registrations.manual_slots(study(spark, data_dir).inputs.manual_trials)


def shared_registration_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows whose number is held by more than one trial."""
    return registrations.shared_numbers(study(spark, data_dir).registrations)


# --- results --------------------------------------------------------------------------------
def latest_manual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual results of the newest dated snapshot only."""
    return study(spark, data_dir).latest_manual


def link_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results linked to trial ids, plus unseen verified results."""
    return study(spark, data_dir).results


# --- duplicates -----------------------------------------------------------------------------
def duplicate_trial_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials sharing a registration number, ranked by registry preference; also published as CSV."""
    return exports.published(study(spark, data_dir), "duplicate-trials", output_root(spark))


def deduplicated_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial with its duplicate flag and primary."""
    return study(spark, data_dir).deduplicated_trials.select("id", "trialid", "is_dupe", "dupe_primary")


def deduplicated_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations moved to primaries, one row per number."""
    return study(spark, data_dir).deduplicated_registrations


def deduplicated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results re-pointed to primary trials."""
    return study(spark, data_dir).deduplicated_results


def duplicate_clusters_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of trials linked through shared numbers, chains of any length."""
    s = study(spark, data_dir)
    return dedup.duplicate_clusters(s.registrations, s.trial_keys, s.config.registry_preference)


# --- cohort ---------------------------------------------------------------------------------
def screen_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials passing all eight screening criteria."""
    return study(spark, data_dir).cohort


def screening_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, fail and unknown counts per screening criterion among survivors."""
    return study(spark, data_dir).screening_counts


def included_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-protocol results of cohort trials."""
    return study(spark, data_dir).included_results.select(*RESULT_OUT)


def reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort trials with a per-protocol result."""
    s = study(spark, data_dir)
    return cohort_plan.reporting_rate(s.cohort, s.included_results)


# --- time to publication --------------------------------------------------------------------
def time_to_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion origin, first publication per route and days to event or censoring; also published as CSV."""
    return exports.published(study(spark, data_dir), "kaplan-meier-time-to-pub", output_root(spark))


def time_to_publication_3mo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-to-publication table with follow-up to the extended cutoff; also published as CSV."""
    return exports.published(study(spark, data_dir), "kaplan-meier-time-to-pub_3-mo", output_root(spark))


def _curve_subjects(s: Study) -> DataFrame:
    return s.route_subjects.where(F.col("time").isNotNull() & (F.col("time") >= 0))


def kaplan_meier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit curves of time to first publication per route."""
    return survival.kaplan_meier(_curve_subjects(study(spark, data_dir)), ["route"])


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk, cumulative event and censoring counts at regular day marks per route."""
    s = study(spark, data_dir)
    return survival.risk_table(_curve_subjects(s), ["route"], step=s.config.risk_table_step)


def median_time_to_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days to first publication per route with subject counts."""
    s = study(spark, data_dir)
    subjects = s.route_subjects
    counts = subjects.groupBy("route").agg(
        F.count_if(F.col("time") < 0).alias("n_negative"),
        F.count_if(F.col("time") >= 0).alias("n_subjects"),
        F.count_if((F.col("time") >= 0) & F.col("event")).alias("n_events"))
    medians = survival.median_time(survival.kaplan_meier(_curve_subjects(s), ["route"]), ["route"])
    routes = spark.createDataFrame([(r,) for r in MAIN_ROUTES], "route string")
    return routes.join(counts, "route", "left").join(medians, "route", "left").select(
        "route", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_negative", "n_subjects", "n_events")],
        F.col("median_time").cast("int").alias("median_time"))


def route_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay quartiles for trials with both, preprint-only or article-only publications."""
    s = study(spark, data_dir)
    return timing.route_lag_summary(s.time_to_publication, s.config.publication_cutoff)


# --- publications ---------------------------------------------------------------------------
def first_publication_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest publication date per trial, overall and per route, over all linked results."""
    res = study(spark, data_dir).deduplicated_results.where(F.col("id").isNotNull())
    dp, pt = F.col("date_publication"), F.col("pub_type")
    return res.groupBy("id").agg(
        F.min(dp).alias("first_any"),
        F.min(F.when(pt == "full_results_journal_article", dp)).alias("first_article"),
        F.min(F.when(pt == "full_results_preprint", dp)).alias("first_preprint"),
        F.min(F.when(pt == "summary_results", dp)).alias("first_summary"),
        F.min(F.when(pt.contains("interim"), dp)).alias("first_interim"))


def latest_completion_per_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest completion date stated in any linked publication of each trial."""
    res = study(spark, data_dir).deduplicated_results.where(
        F.col("id").isNotNull() & F.col("date_completion").isNotNull())
    return res.groupBy("id").agg(F.max("date_completion").alias("latest_completion"),
                                 F.count_distinct("date_completion").alias("n_completion_dates"))


def upsert_completion_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort completion dates overwritten by the latest completion stated in per-protocol publications."""
    s = study(spark, data_dir)
    base = s.cohort.select("id", F.col("rcd_auto").alias("date_completion"))
    updates = s.included_results.where(F.col("date_completion").isNotNull()).groupBy("id").agg(
        F.max("date_completion").alias("date_completion"))
    merged = update_rows(base, updates, "id", ["date_completion"], marker="_updated")
    return merged.select("id", "date_completion", F.when(F.col("_updated"), F.lit("publication"))
                         .otherwise(F.lit("registry")).alias("origin"))


def result_doi_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOIs linked to two or more trials."""
    res = study(spark, data_dir).deduplicated_results.where(F.col("doi").isNotNull() & F.col("id").isNotNull())
    return res.groupBy("doi").agg(F.count_distinct("id").alias("n_trials"), F.count(F.lit(1)).alias("n_rows")) \
        .where("n_trials >= 2")


def result_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked results by publication type, search type and search engine."""
    return study(spark, data_dir).deduplicated_results.groupBy("pub_type", "search_type", "search_engine").agg(
        F.count(F.lit(1)).alias("n"))


def unlinked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results naming no known trial, by the number they name."""
    res = study(spark, data_dir).deduplicated_results.where(F.col("id").isNull())
    return res.groupBy("trn").agg(F.count(F.lit(1)).alias("n_results"), F.count("date_publication").alias("n_dated"))


def top_trials_by_result_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten trials with the most linked result records."""
    counts = study(spark, data_dir).deduplicated_results.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_results"))
    return report.rank_top(counts, "id", "n_results", 10)


def results_per_trial_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trials have exactly k linked results, for each k."""
    per_trial = study(spark, data_dir).deduplicated_results.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_results"))
    return per_trial.groupBy("n_results").agg(F.count(F.lit(1)).alias("n_trials"))


def unseen_verified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified results without a number whose DOI and PMID are unknown to the manual results."""
    s = study(spark, data_dir)
    kept = results_plan.unseen_verified(s.inputs.verified_results, s.latest_manual, null_matches=False)
    return kept.select("doi", "pmid", "pub_type", "date_publication")


def quarantine_invalid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot manual results that break a validity rule, with the first rule broken.

    Accepted and quarantined rows are written to tables of their own.
    """
    quarantined = exports.quarantined(study(spark, data_dir), output_root(spark))
    return quarantined.select("trialid", "doi", "pmid", "pub_type", "date_publication", "reason")


def approx_heavy_hitter_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial numbers holding at least 1% of the newest manual results."""
    return sketches.heavy_hitters(study(spark, data_dir).latest_manual, "trialid", 0.01, "est_rows")


def approx_distinct_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct DOIs per publication type in the newest snapshot."""
    return study(spark, data_dir).latest_manual.groupBy("pub_type").agg(
        F.approx_count_distinct("doi", 0.01).cast("double").alias("approx_distinct_dois"),
        F.count(F.lit(1)).alias("n_rows"))


def snapshot_diff_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added or removed between the two newest manual-results snapshots."""
    return checks.snapshot_diff(study(spark, data_dir).inputs.manual_results)


# --- cohort reports -------------------------------------------------------------------------
def sensitivity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting rate under three alternative rules."""
    s = study(spark, data_dir)
    return cohort_plan.sensitivity_scenarios(s.cohort_trials, s.deduplicated_results, s.config, s.hot_ids)


def sensitivity_latest_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting rate with each trial's latest known completion date."""
    s = study(spark, data_dir)
    return sensitivity.latest_completion(s.cohort_trials, s.deduplicated_results, s.included_results, s.config)


def excluded_results_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why found results are outside the per-protocol set, through seven ordered criteria."""
    s = study(spark, data_dir)
    # The counts read the rows several times, so the few columns they need are stored.
    rows = materialize(s.results_with_facts.select("pub_type", "trn", "date_publication", "rcd_auto", "in_cohort"), "excluded_results")
    return sensitivity.excluded_results(rows, s.config)[0]


def excluded_cross_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations of eligible trials that failed the completion cutoff; also published as CSV."""
    return exports.published(study(spark, data_dir), "cd-excluded-cross-registrations", output_root(spark))


def trial_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country group of each cohort trial, rare countries lumped, with the table order."""
    s = study(spark, data_dir)
    return report.country_categories(s.cohort_trials, s.config)


def trial_registry_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry group of each cohort trial, rare registries lumped, with the table order."""
    s = study(spark, data_dir)
    return report.registry_categories(s.cohort, s.deduplicated_registrations, s.config)


def registry_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting rate per registry, once per registration of a cohort trial."""
    s = study(spark, data_dir)
    return report.registry_rates(s.cohort, s.deduplicated_registrations, s.included_results)


def reporting_rate_by_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting rate of cohort trials by registration month."""
    s = study(spark, data_dir)
    return cohort_plan.group_rate(s.cohort_trials, s.included_results,
                                  F.date_format("date_registration", "yyyy-MM"), "registration_month")


def reporting_rate_by_country_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting rate of cohort trials per country or 'Multinational'."""
    s = study(spark, data_dir)
    return cohort_plan.group_rate(s.cohort_trials, s.included_results,
                                  report.country_group(F.col("countries")), "country_group")


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment, phase, registry and country by results status."""
    s = study(spark, data_dir)
    return report.cohort_characteristics(s.cohort, s.cohort_trials, s.deduplicated_registrations,
                                         s.included_results, s.config)


def publication_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-protocol results by route, registration timing and country group."""
    s = study(spark, data_dir)
    return report.route_counts(s.included_results, s.trials, s.hot_ids)


def publication_route_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct publication routes of each cohort trial with per-protocol results; also published as CSV."""
    return exports.published(study(spark, data_dir), "pub-type-sets", output_root(spark))


def publication_route_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per exact combination of publication routes."""
    return report.route_combinations(report.route_sets(study(spark, data_dir).included_results))


def publication_route_venn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive regions of the three publication-route sets."""
    return report.route_venn(report.route_sets(study(spark, data_dir).included_results), spark)


def summary_results_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to registry summary results and the trials' registries, as quoted phrases."""
    s = study(spark, data_dir)
    return report.summary_results_text(s.time_to_publication, s.deduplicated_registrations)


def publication_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from completion to first publication in 30-day bins per route."""
    return report.delay_distribution(study(spark, data_dir).route_subjects)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of days to first publication per route."""
    return report.approx_delay_quantiles(study(spark, data_dir).route_subjects)


def time_to_publication_by_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit curve of time to any publication by the registry of each trial's own number."""
    s = study(spark, data_dir)
    subjects = s.time_to_publication.join(s.cohort.select("id", "trialid"), "id").select(
        registry_of(F.col("trialid")).alias("registry"), F.col("time_publication_any").alias("time"),
        F.col("publication_any").alias("event")).where(F.col("time").isNotNull() & (F.col("time") >= 0))
    return survival.kaplan_meier(subjects, ["registry"]).select("registry", "time", "n_risk", "n_event", "surv")


def completion_date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of scraped and manually found completion dates."""
    t = study(spark, data_dir).trials
    auto, manual = F.col("rcd_auto"), F.col("rcd_manual")
    category = (F.when(auto.isNull() & manual.isNull(), F.lit("both_missing"))
                .when(manual.isNull(), F.lit("auto_only")).when(auto.isNull(), F.lit("manual_only"))
                .when(auto == manual, F.lit("equal")).when(manual > auto, F.lit("manual_later"))
                .otherwise(F.lit("manual_earlier")))
    days = F.datediff(manual, auto)
    stats = t.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.median(days).alias("_median"))
    names = spark.createDataFrame([(c,) for c in ("both_missing", "auto_only", "manual_only", "equal",
                                                   "manual_later", "manual_earlier")], "category string")
    return names.join(stats, "category", "left").select(
        "category", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("category").isin("manual_later", "manual_earlier"), F.col("_median").cast("double"))
        .alias("median_days"))


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scalar figure quoted in the study report, one named metric per row."""
    s = study(spark, data_dir)
    counts = s.screening_counts
    named = counts.where(F.col("value").isNotNull()).select(
        F.when(F.col("name") == "ictrp_all", F.lit("n_ictrp"))
        .otherwise(F.concat(F.lit("n_"), F.regexp_replace("name", "^is_", ""),
                            F.when(~F.col("value"), F.lit("_ex")).otherwise(F.lit("")))).alias("metric"),
        F.col("n").cast("double").alias("value"))
    expected = ["n_ictrp"] + [f"n_{c[3:]}{suffix}" for c in cohort_plan.SCREENING_CRITERIA for suffix in ("", "_ex")]
    skeleton = spark.createDataFrame([(m,) for m in expected], "metric string")
    screening = skeleton.join(named, "metric", "left").select("metric", F.coalesce("value", F.lit(0.0)).alias("value"))
    rate = cohort_plan.reporting_rate(s.cohort, s.included_results)
    rate_rows = rate.select(F.inline(F.array(
        F.struct(F.lit("n_full_results").alias("metric"), F.col("n_results").cast("double").alias("value")),
        F.struct(F.lit("n_trials_w_results").alias("metric"), F.col("n_trials_w_results").cast("double").alias("value")),
        F.struct(F.lit("p_trials_w_results").alias("metric"), F.col("p_trials_w_results").alias("value")))))
    pub_cd = s.included_results.where(F.col("date_completion").isNotNull()).agg(
        F.count_distinct("id").cast("double").alias("value")).select(F.lit("n_trials_pub_cd").alias("metric"), "value")
    negative = s.time_to_publication.agg(F.count_if(F.col("time_publication_any") < 0).cast("double").alias("value")) \
        .select(F.lit("n_negative_any").alias("metric"), "value")
    cross = sensitivity.cross_registration_counts(
        sensitivity.excluded_cross_registrations(s.trials, s.deduplicated_registrations)).select(F.inline(F.array(
            F.struct(F.lit("n_cd_excl_cross_registrations").alias("metric"), F.col("n_rows").cast("double").alias("value")),
            F.struct(F.lit("n_cd_excl_trials_w_cross_registrations").alias("metric"),
                     F.col("n_trials").cast("double").alias("value")))))
    return screening.unionByName(rate_rows).unionByName(pub_cd).unionByName(negative).unionByName(cross)


# --- inputs and checks ----------------------------------------------------------------------
def unmatched_registry_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped registry numbers matching no platform record."""
    i = study(spark, data_dir).inputs
    return checks.unmatched_scrapes(i.registry_scrapes, i.ictrp_trials)


def manual_trials_outside_ictrp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manually screened trials absent from the platform extract."""
    i = study(spark, data_dir).inputs
    return checks.manual_outside_platform(i.manual_trials, i.ictrp_trials)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known data-quality problems in the raw inputs."""
    s = study(spark, data_dir)
    i = s.inputs
    return checks.quality_report(i.ictrp_trials, i.registry_scrapes, i.manual_trials, s.latest_manual,
                                 i.verified_results)


def registry_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry numbers whose scraped record changed between scrapes."""
    return checks.status_changes(study(spark, data_dir).inputs.registry_scrapes)


def registry_of_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of every distinct registration number in the inputs."""
    i = study(spark, data_dir).inputs
    return checks.registration_numbers(i.ictrp_trials, i.manual_trials, i.manual_results, i.verified_results)


# --- survey ---------------------------------------------------------------------------------
def search_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First start and last end of completed manual searches."""
    return survey.search_period(study(spark, data_dir).inputs.search_responses)


def searcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, finished searches, median duration and find rate per searcher."""
    return survey.searcher_workload(study(spark, data_dir).inputs.search_responses)


def searched_trials_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort trials with a completed manual search."""
    s = study(spark, data_dir)
    searched = survey.searched_numbers(s.inputs.search_responses)
    flagged = s.cohort.join(searched, s.cohort["trialid"] == searched["trn"], "left_semi")
    tagged = s.cohort.select(F.lit(True).alias("_c"), F.lit(False).alias("_s")).unionByName(
        flagged.select(F.lit(False).alias("_c"), F.lit(True).alias("_s")))
    return tagged.agg(F.count_if("_c").alias("n_cohort"), F.count_if("_s").alias("n_searched")).withColumn(
        "p_searched", F.try_divide(F.col("n_searched").cast("double"), F.col("n_cohort").cast("double")))


def survey_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every text column of the survey export."""
    return survey.column_types(study(spark, data_dir).inputs.search_responses)


def survey_clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique snake_case names from the survey's display header."""
    return survey.clean_headers(study(spark, data_dir).inputs.search_responses)


# --- build and publish ----------------------------------------------------------------------
def _run_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Output folder for a job over ``data_dir``: stable for the same inputs, so reruns resume."""
    return f"{output_root(spark)}/{kind}-{input_fingerprint(spark, data_dir, SCHEMAS)}"


def _stream_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Output folder of a stream: one for each input folder, so that new files continue where it stopped."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return f"{output_root(spark)}/{kind}-{sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def build_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trial database stage by stage into the output folder, resuming finished stages."""
    s = study(spark, data_dir)
    return build.build_database(spark, s.inputs, _run_folder(spark, data_dir, "build"), s.config)


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish de-duplicated trials, registrations and results as headed CSV files."""
    s = study(spark, data_dir)
    trials_table = s.deduplicated_trials.drop(*build.NUMBERED_SLOT_COLUMNS)
    # Each publication goes to a fresh folder, so earlier publications are never replaced.
    out = f"{_run_folder(spark, data_dir, 'publish')}/{uuid.uuid4().hex}"
    return build.publish_tables(spark, trials_table, s.deduplicated_registrations, s.deduplicated_results, out)


# --- streams --------------------------------------------------------------------------------
def results_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual results linked to trials as they arrive, with running counts in a keyed table."""
    s = study(spark, data_dir)
    rows = streams.stream_source(spark, f"{data_dir.rstrip('/')}/manual_results.parquet", MANUAL_RESULTS)
    agg = streams.results_intake(rows, s.trial_keys, s.hot_trialids)
    return streams.run_to_keyed_table(agg, _stream_folder(spark, data_dir, "results-intake"),
                                      ["source_file", "id", "trn", "pub_type"])


def search_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily searches and finished searches per searcher, maintained from the survey stream."""
    rows = streams.stream_source(spark, f"{data_dir.rstrip('/')}/search_responses.parquet", SEARCH_RESPONSES)
    return streams.run_to_keyed_table(streams.search_progress(rows), _stream_folder(spark, data_dir, "search-progress"),
                                      ["searcher", "start_day"])


def registry_scrape_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current registry record per number (its first scrape), upserted from the scrape stream."""
    rows = streams.stream_source(spark, f"{data_dir.rstrip('/')}/registry_scrapes.parquet", REGISTRY_SCRAPES)
    table = streams.run_to_keyed_table(streams.first_scrapes(rows), _stream_folder(spark, data_dir, "scrape-upsert"),
                                       ["trial_id"])
    return table.withColumn("scraped_at", F.col("scraped_at").cast("timestamp"))


# --- screening queue ------------------------------------------------------------------------
def screening_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscreened trials ranked by the predicted chance that manual screening includes them."""
    return model.screening_queue(study(spark, data_dir).trials)


def trials_with_results_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trial with any result, with numbered registration groups and result summaries."""
    s = study(spark, data_dir)
    return report.trials_with_results_wide(s.deduplicated_trials, s.deduplicated_registrations,
                                           s.deduplicated_results)


# --- publications across sources ------------------------------------------------------------
def publication_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct publications, recognised by shared DOIs and PMIDs, with their records, numbers and first date."""
    s = study(spark, data_dir)
    return publications.catalogue(s.latest_manual, s.inputs.verified_results)


def recovered_verified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified results that name a number but never reached the manual results, linked through any of their numbers."""
    s = study(spark, data_dir)
    return results_plan.recovered_verified(s.inputs.verified_results, s.latest_manual, s.deduplicated_registrations)


def publication_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How enrollment, multinational conduct, late registration and registry relate to the speed of publication."""
    s = study(spark, data_dir)
    return proportional_hazards(timing.hazard_subjects(s.time_to_publication_3mo, s.cohort, s.cohort_trials), timing.HAZARD_TERMS)


# --- further report jobs --------------------------------------------------------------------
def screening_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per screening step: trials passed, excluded and unknown (NULL), 0 when none."""
    s = study(spark, data_dir)
    return funnel_report(s.screening_counts, spark, list(cohort_plan.SCREENING_CRITERIA))


def unexplained_excluded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found results that pass every exclusion check yet are outside the per-protocol set."""
    s = study(spark, data_dir)
    return sensitivity.excluded_results(s.results_with_facts, s.config)[1].select(*RESULT_OUT)


def cross_registration_exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with more than one registration among trials excluded by the completion cutoff, and their trials."""
    s = study(spark, data_dir)
    return sensitivity.cross_registration_counts(
        sensitivity.excluded_cross_registrations(s.trials, s.deduplicated_registrations))


def survey_responses_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses with clean column names and inferred types applied."""
    return survey.apply_types(study(spark, data_dir).inputs.search_responses)


def time_to_publication_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit curve of time to any publication, stratified by the trial's phase text."""
    s = study(spark, data_dir)
    subjects = s.time_to_publication.join(s.cohort_trials.select("id", "phase"), "id").select(
        "phase", F.col("time_publication_any").alias("time"), F.col("publication_any").alias("event")
    ).where(F.col("time").isNotNull() & (F.col("time") >= 0))
    return survival.kaplan_meier(subjects, ["phase"]).select("phase", "time", "n_risk", "n_event", "surv")


def time_to_publication_by_country_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit curve of time to any publication per country, or 'Multinational'."""
    s = study(spark, data_dir)
    groups = s.cohort_trials.select("id", report.country_group(F.col("countries")).alias("country_group"))
    subjects = s.time_to_publication.join(groups, "id").select(
        "country_group", F.col("time_publication_any").alias("time"), F.col("publication_any").alias("event")
    ).where(F.col("time").isNotNull() & (F.col("time") >= 0))
    return survival.kaplan_meier(subjects, ["country_group"]).select(
        "country_group", "time", "n_risk", "n_event", "n_censor", "surv")


def trial_result_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result linked to a trial, whatever its type and date, numbered within the trial."""
    columns = ["pub_type", "doi", "pmid", "cord_id", "url", "date_publication", "date_completion"]
    rows = study(spark, data_dir).deduplicated_results.where(F.col("id").isNotNull()).select(
        "id", *columns, F.col("comments").alias("comments_results"))
    numbered = number_rows(rows, [*columns, "comments_results"], ["id"], name="n_result")
    return numbered.select("id", F.col("n_result").cast("int"), *columns, "comments_results")


def registry_reporting_rates_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting rate per registry and country group, once per registration of a cohort trial."""
    s = study(spark, data_dir)
    groups = s.cohort_trials.select("id", report.country_group(F.col("countries")).alias("country_group"))
    regs = s.deduplicated_registrations.join(groups, "id")
    with_results = s.included_results.select(F.col("id").alias("_rid")).distinct()
    flagged = regs.join(with_results, regs["id"] == with_results["_rid"], "left")
    return flagged.groupBy("registry", "country_group").agg(
        F.count(F.lit(1)).alias("n_reg"), F.count("_rid").alias("n_results")).withColumn(
        "prop_results", F.col("n_results") / F.col("n_reg"))


def publication_rate_by_search_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-protocol results and trials found by each search engine (NULL: found without one), with shares."""
    s = study(spark, data_dir)
    inc = s.included_results.select("id", "search_engine")
    # One aggregation gives each engine's row and the grand total (grouping id 1); the window then
    # runs over that result, one row per engine plus one.
    counts = inc.rollup("search_engine").agg(F.count(F.lit(1)).alias("n_results"),
                                             F.count_distinct("id").alias("n_trials"),
                                             F.grouping_id().alias("_total"))
    everything = Window.partitionBy()
    all_results = F.max(F.when(F.col("_total") == 1, F.col("n_results"))).over(everything)
    all_trials = F.max(F.when(F.col("_total") == 1, F.col("n_trials"))).over(everything)
    return counts.select(
        "search_engine", "n_results", "n_trials",
        F.try_divide(F.col("n_results").cast("double"), all_results.cast("double")).alias("share_results"),
        F.try_divide(F.col("n_trials").cast("double"), all_trials.cast("double")).alias("share_trials"),
        "_total").where(F.col("_total") == 0).drop("_total")
