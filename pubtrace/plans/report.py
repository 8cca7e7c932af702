"""Report tables: categories, per-group rates, publication routes, cohort characteristics, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubtrace.config import StudyConfig
from pubtrace.functions.values import join_values, percent_label
from pubtrace.operators.categories import level_ranks, lump_rare
from pubtrace.operators.skew import salted_join
from pubtrace.operators.summaries import QUARTILES, exclusive_regions, set_combinations

MULTINATIONAL = "Multinational"
COUNTRY_OTHER = "Countries with <5 trials"
NO_COUNTRY = "No Country Given"
CROSS_REGISTERED = "Cross-registered"
REGISTRY_OTHER = "Registries with <3 trials"

# Publication route labels used in figures and exports.
ROUTE_LABELS = {"full_results_preprint": "Preprint", "full_results_journal_article": "Journal Article",
                "summary_results": "Registry Results"}
ROUTE_COUNT_LABELS = {"full_results_preprint": "Full Preprint",
                      "full_results_journal_article": "Full Journal Article",
                      "summary_results": "Registry Results"}


def recode(col, mapping: dict) -> F.Column:
    """Map codes to labels; unmatched values become NULL."""
    out = None
    for code, label in mapping.items():
        out = F.when(col == code, F.lit(label)) if out is None else out.when(col == code, F.lit(label))
    return out


def country_group(countries) -> F.Column:
    """'Multinational' when the countries text has a comma (even inside one name), else the text."""
    return F.when(countries.contains(","), F.lit(MULTINATIONAL)).otherwise(countries)


def country_categories(cohort_trials: DataFrame, config: StudyConfig) -> DataFrame:
    """``(id, country_group, level_rank)`` with rare countries lumped."""
    grouped = cohort_trials.select("id", country_group(F.col("countries")).alias("country_group"))
    lumped = lump_rare(grouped, "country_group", config.country_lump_min, COUNTRY_OTHER)
    ranks = level_ranks(lumped, "country_group", pin_last=[MULTINATIONAL, COUNTRY_OTHER, NO_COUNTRY])
    return lumped.join(ranks, "country_group", "left").select("id", "country_group", "level_rank")


def registry_groups(cohort: DataFrame, dedup_registrations: DataFrame) -> DataFrame:
    """``(id, registry_group)`` for cohort trials with registrations: their one registry, or 'Cross-registered'."""
    regs = dedup_registrations.join(cohort.select("id"), "id", "left_semi")
    per_trial = regs.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.first("registry").alias("_registry"))
    return per_trial.select("id", F.when(F.col("_n") == 1, F.col("_registry"))
                            .otherwise(F.lit(CROSS_REGISTERED)).alias("registry_group"))


def registry_categories(cohort: DataFrame, dedup_registrations: DataFrame, config: StudyConfig) -> DataFrame:
    """``(id, registry_group, level_rank)`` with rare registries lumped."""
    lumped = lump_rare(registry_groups(cohort, dedup_registrations), "registry_group",
                       config.registry_lump_min, REGISTRY_OTHER)
    ranks = level_ranks(lumped, "registry_group", pin_first=[CROSS_REGISTERED], pin_last=[REGISTRY_OTHER])
    return lumped.join(ranks, "registry_group", "left").select("id", "registry_group", "level_rank")


def registry_rates(cohort: DataFrame, dedup_registrations: DataFrame, included: DataFrame) -> DataFrame:
    """Reporting rate per registry, counting each registration of a cohort trial."""
    regs = dedup_registrations.join(cohort.select("id"), "id", "left_semi")
    with_results = included.select(F.col("id").alias("_rid")).distinct()
    flagged = regs.join(with_results, regs["id"] == with_results["_rid"], "left")
    out = flagged.groupBy("registry").agg(F.count(F.lit(1)).alias("n_reg"), F.count("_rid").alias("n_results"))
    return out.select("registry", "n_reg", "n_results",
                      (F.col("n_results") / F.col("n_reg")).alias("prop_results"),
                      percent_label(F.col("n_results"), F.col("n_reg")).alias("label"))


def route_counts(included: DataFrame, trials: DataFrame, hot: list = ()) -> DataFrame:
    """Per-protocol results by route, registration timing and country group."""
    t = trials.select(F.col("id").alias("_tid"), "countries", "retrospective_registration")
    rows = salted_join(included, t, "id", "_tid", "left", list(hot))
    registration = F.when(F.col("retrospective_registration"), F.lit("Retrospective")) \
        .when(~F.col("retrospective_registration"), F.lit("Prospective"))
    return rows.groupBy(recode(F.col("pub_type"), ROUTE_COUNT_LABELS).alias("route"),
                        registration.alias("registration"),
                        country_group(F.col("countries")).alias("country_group")).agg(
        F.count(F.lit(1)).alias("n"))


def route_sets(included: DataFrame) -> DataFrame:
    """Distinct ``(id, pub_type)`` with route labels."""
    return included.select("id", recode(F.col("pub_type"), ROUTE_LABELS).alias("pub_type")).distinct()


def route_combinations(sets: DataFrame) -> DataFrame:
    """Trials per exact combination of route labels, labels joined with ' & '."""
    combos = set_combinations(sets, "id", "pub_type")
    return combos.select(F.col("combo").alias("routes"), F.col("n").alias("n_trials"))


def route_venn(sets: DataFrame, spark: SparkSession) -> DataFrame:
    """Exclusive regions of the preprint, journal-article and registry-results sets."""
    return exclusive_regions(sets, "id", "pub_type", ["Preprint", "Journal Article", "Registry Results"],
                             ["in_preprint", "in_article", "in_registry"], spark)


def summary_results_text(ttp: DataFrame, dedup_registrations: DataFrame) -> DataFrame:
    """Days to registry summary results and the trials' registries, as 'a, b and c' phrases.

    The lists hold one entry per trial with summary results (days) and per distinct registry,
    which is what the report quotes.
    """
    summary = ttp.where(F.col("publication_summary"))
    regs = dedup_registrations.join(summary.select("id"), "id", "left_semi").where(F.col("registry").isNotNull())
    # One tagged union and one aggregation: no join between one-row tables.
    tagged = summary.select(F.lit(True).alias("_trial"), F.col("time_publication_summary").alias("_day"),
                            F.lit(None).cast("string").alias("_registry")) \
        .unionByName(regs.select(F.lit(False).alias("_trial"), F.lit(None).cast("int").alias("_day"),
                                 F.col("registry").alias("_registry")))
    out = tagged.agg(F.count_if("_trial").alias("n_trials"),
                     F.sort_array(F.collect_list("_day")).alias("_days"),
                     F.array_sort(F.collect_set("_registry")).alias("_regs"))
    return out.select("n_trials", join_values(F.transform("_days", lambda x: x.cast("string"))).alias("days_text"),
                      join_values(F.col("_regs")).alias("registries_text"))


STRATA = ("With Results", "Without Results", "Overall")


def cohort_characteristics(cohort: DataFrame, cohort_trials: DataFrame, dedup_registrations: DataFrame,
                           included: DataFrame, config: StudyConfig) -> DataFrame:
    """Enrollment, phase, registry and country per stratum (with results, without, overall).

    Each trial row is emitted once for its own stratum and once for 'Overall', so one
    aggregation per table shape covers all three strata. Strata without trials are listed with 0.
    """
    with_results = included.select(F.col("id").alias("_rid")).distinct()
    registry = lump_rare(registry_groups(cohort, dedup_registrations), "registry_group",
                         config.registry_lump_min, REGISTRY_OTHER)
    country = lump_rare(cohort_trials.select("id", country_group(F.col("countries")).alias("country_group")),
                        "country_group", config.country_lump_min, COUNTRY_OTHER)
    base = (cohort.select("id", "target_enrollment")
            .join(cohort_trials.select("id", "phase"), "id", "left")
            .join(registry, "id", "left").join(country, "id", "left")
            .join(with_results, F.col("id") == F.col("_rid"), "left")
            .withColumn("_own", F.when(F.col("_rid").isNotNull(), F.lit("With Results"))
                        .otherwise(F.lit("Without Results")))
            .select("*", F.explode(F.array(F.col("_own"), F.lit("Overall"))).alias("stratum")))
    # Every value of a trial is a row of its own, so the cohort is read once. The number of trials is a variable
    # without levels, and percentages need no second pass over the trials, only over the counted levels.
    none = F.lit(None).cast("string")
    long = base.select("stratum", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), level.alias("level"), number.alias("number")) for v, level, number in [
            ("N", none, F.lit(None).cast("double")), ("enrollment", none, F.col("target_enrollment")),
            *[(v, F.col(c), F.lit(None).cast("double")) for v, c in (("phase", "phase"), ("registry", "registry_group"), ("countries", "country_group"))]]])))
    long = long.where((F.col("variable") == "N") | F.col("level").isNotNull() | F.col("number").isNotNull())
    cells = long.groupBy("variable", "level").agg(*[c for t in STRATA for c in (
        F.count_if(F.col("stratum") == t).alias(f"{t}_n"),
        F.percentile(F.when(F.col("stratum") == t, F.col("number")), QUARTILES).alias(f"{t}_q"))])
    # The number of trials and the enrollment are listed for strata without trials too.
    always = cohort.sparkSession.createDataFrame([("N",), ("enrollment",)], "variable string").join(cells, "variable", "left")
    cells = always.select(*cells.columns).unionByName(cells.where(F.col("level").isNotNull()))
    rows = cells.select("variable", "level", F.inline(F.array(*[
        F.struct(F.lit(t).alias("stratum"), F.coalesce(F.col(f"`{t}_n`"), F.lit(0)).alias("n"), F.col(f"`{t}_q`").alias("q")) for t in STRATA])))
    share = F.lit(100.0) * F.col("n") / F.nullif(F.sum("n").over(Window.partitionBy("variable", "stratum")), F.lit(0))
    return rows.select("variable", "level", "stratum", F.col("n").cast("long").alias("n"), F.when(F.col("level").isNotNull(), share).alias("pct"),
                       *[F.get("q", F.lit(i)).alias(q) for i, q in enumerate(("q1", "median", "q3"))])


def delay_distribution(subjects: DataFrame, width: int = 30) -> DataFrame:
    """Events per route in ``width``-day bins (floor toward minus infinity)."""
    events = subjects.where(F.col("event") & F.col("time").isNotNull())
    return events.groupBy("route", (F.floor(F.col("time") / width) * width).cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n"))


def approx_delay_quantiles(subjects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of event times per route (rank error at most n / accuracy)."""
    events = subjects.where(F.col("event") & F.col("time").isNotNull())
    q = events.groupBy("route").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("time", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("route", F.inline(F.arrays_zip(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)).alias("p"),
                                                    F.col("_q").alias("value"))), "n") \
        .select("route", "p", "n", F.col("value").cast("int").alias("value"))


def rank_top(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` best rows by ``value`` descending, ties by ``key``, with their rank (a distributed top-k)."""
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
                      .cast("int").alias("rank"), key, value)


def trials_with_results_wide(trials: DataFrame, dedup_registrations: DataFrame, results: DataFrame) -> DataFrame:
    """One row per trial with any linked result, screened or not, for outside users.

    Registrations become numbered column groups (``trn_1``, ``registry_1``, ``source_1``, ...),
    as wide as the longest registration list. Results are summarized per publication type
    (counts and first and last publication dates) rather than one column group per result:
    a single trial can hold a large share of all results, and a column group per result would
    make the table's width grow with the data.
    """
    linked = results.where(F.col("id").isNotNull())
    with_results = linked.select("id").distinct()
    regs = dedup_registrations.join(with_results, "id", "left_semi")
    width = regs.agg(F.max("n_trn")).first()[0] or 0
    slots = list(range(1, width + 1))
    wide_regs = regs.groupBy("id").pivot("n_trn", slots).agg(
        F.first("trn").alias("trn"), F.first("registry").alias("registry"), F.first("source").alias("source"))
    wide_regs = wide_regs.withColumnsRenamed(
        {f"{k}_{part}": f"{part}_{k}" for k in slots for part in ("trn", "registry", "source")})
    pt = F.col("pub_type")
    summary = linked.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_results"),
        *[F.count_if(pt == t).alias(f"n_{t}") for t in PUB_TYPE_COLUMNS],
        F.min("date_publication").alias("first_publication"),
        F.max("date_publication").alias("last_publication"),
        F.max("date_completion").alias("latest_stated_completion"))
    base = trials.join(with_results, "id", "left_semi").select(
        "id", "trialid", "source_register", "rcd_auto", "rcd_manual", "is_dupe", "dupe_primary")
    ordered_regs = [f"{part}_{k}" for k in slots for part in ("trn", "registry", "source")]
    return base.join(summary, "id").join(wide_regs, "id", "left").select(
        *base.columns, *ordered_regs, *[c for c in summary.columns if c != "id"])


# Publication types summarized in the wide export, one count column each.
PUB_TYPE_COLUMNS = ("full_results_journal_article", "full_results_preprint", "summary_results",
                    "interim_results_journal_article", "interim_results_preprint", "interim_result", "other")
