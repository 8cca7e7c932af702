"""Time from trial completion to first publication, per publication route."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.config import MAIN_ROUTES, ROUTE_PUB_TYPES
from pubtrace.functions.identifiers import registry_of
from pubtrace.functions.logic import lacks_all
from pubtrace.operators.skew import salted_join
from pubtrace.operators.summaries import quartiles
from pubtrace.plans.cohort import main_type


def _route_filter(route: str):
    if route == "any":
        return main_type(F.col("pub_type"))
    return F.col("pub_type") == F.lit(ROUTE_PUB_TYPES[route])


def time_to_publication(cohort: DataFrame, results: DataFrame, cutoff: dt.date,
                        with_interim: bool = True, hot: list = ()) -> DataFrame:
    """One row per cohort trial: completion origin, first date per route, event flags and days.

    The origin is the latest completion stated in an included publication, else the registry
    completion date. All routes come from one aggregation per trial over the results published
    by ``cutoff`` (a partial aggregate, so a trial with very many results is reduced map-side).
    ``with_interim`` adds the route that also admits interim results; as in the study, its
    time tests ``publication_any``, so an interim-only trial gets the censoring time.
    """
    routes = list(MAIN_ROUTES)
    candidates = (salted_join(results, cohort.select(F.col("id").alias("_cohort_id")), "id", "_cohort_id",
                              "left_semi", list(hot))
                  .where((F.col("date_publication") <= F.lit(cutoff)) & lacks_all(F.col("pub_type"), ["other"])))
    if not with_interim:
        candidates = candidates.where(main_type(F.col("pub_type")))
    aggs = [F.max(F.when(main_type(F.col("pub_type")), F.col("date_completion"))).alias("_completion_pub")]
    aggs += [F.min(F.when(_route_filter(r), F.col("date_publication"))).alias(f"date_publication_{r}") for r in routes]
    if with_interim:
        aggs.append(F.min("date_publication").alias("date_publication_any_w_interim"))
        routes.append("any_w_interim")
    per_trial = candidates.groupBy("id").agg(*aggs)
    table = (cohort.select("id", "rcd_auto").join(per_trial, "id", "left")
             .withColumn("date_completion", F.coalesce("_completion_pub", "rcd_auto"))
             .withColumn("date_cutoff", F.lit(cutoff)))
    for r in routes:
        table = table.withColumn(f"publication_{r}", F.col(f"date_publication_{r}").isNotNull())
    for r in routes:
        tested = "publication_any" if r == "any_w_interim" else f"publication_{r}"
        end = F.when(F.col(tested), F.col(f"date_publication_{r}")).otherwise(F.col("date_cutoff"))
        table = table.withColumn(f"time_publication_{r}", F.datediff(end, F.col("date_completion")).cast("int"))
    return table.select("id", "date_completion", "date_cutoff", *[f"date_publication_{r}" for r in routes],
                        *[f"publication_{r}" for r in routes], *[f"time_publication_{r}" for r in routes])


def route_subjects(ttp: DataFrame, routes=MAIN_ROUTES) -> DataFrame:
    """Long form ``(id, route, time, event)`` of a time-to-publication table (no shuffle)."""
    structs = [F.struct(F.lit(r).alias("route"), F.col(f"time_publication_{r}").alias("time"),
                        F.col(f"publication_{r}").alias("event")) for r in routes]
    return ttp.select("id", F.inline(F.array(*structs)))


def route_lag_summary(ttp: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quartiles of delays for trials with both preprint and article, preprint only, or article only."""
    pre, art = F.col("publication_preprint"), F.col("publication_article")
    segment = (F.when(pre & art, F.lit("both")).when(pre & ~art, F.lit("preprint_only"))
               .when(art & ~pre, F.lit("article_only")))
    metrics = {
        "both": [("preprint_to_article", F.datediff("date_publication_article", "date_publication_preprint")),
                 ("time_to_preprint", F.col("time_publication_preprint")),
                 ("time_to_article", F.col("time_publication_article"))],
        "preprint_only": [("time_to_preprint", F.col("time_publication_preprint")),
                          ("completion_to_cutoff", F.col("time_publication_article")),
                          ("preprint_to_cutoff", F.datediff(F.lit(cutoff), F.col("date_publication_preprint")))],
        "article_only": [("time_to_article", F.col("time_publication_article"))],
    }
    metric_structs = []
    for seg, items in metrics.items():
        for name, expr in items:
            metric_structs.append(F.when(F.col("_segment") == seg, F.struct(
                F.lit(seg).alias("segment"), F.lit(name).alias("metric"), expr.cast("double").alias("value"))))
    long = ttp.withColumn("_segment", segment).where(F.col("_segment").isNotNull()).select(
        F.explode(F.filter(F.array(*metric_structs), lambda s: s.isNotNull())).alias("m")).select("m.*")
    spark = ttp.sparkSession
    skeleton = spark.createDataFrame([(seg, name) for seg, items in metrics.items() for name, _ in items],
                                     "segment string, metric string")
    return quartiles(long, ["segment", "metric"], "value", skeleton)


HAZARD_TERMS = ("log_enrollment", "multinational", "retrospective", "clinicaltrials_gov")


def hazard_subjects(ttp: DataFrame, cohort: DataFrame, trials: DataFrame) -> DataFrame:
    """``(time, event, *HAZARD_TERMS)`` of the trials whose terms are all known: yes-or-no terms are 1 or 0."""
    def flag(condition, name: str):
        return condition.cast("int").alias(name)

    terms = cohort.where("target_enrollment > 0").select("id", F.log("target_enrollment").alias("log_enrollment")).join(
        trials.select("id", flag(F.col("countries").contains(","), "multinational"), flag(F.col("retrospective_registration"), "retrospective"),
                      flag(F.coalesce(registry_of(F.col("trialid")) == "ClinicalTrials.gov", F.lit(False)), "clinicaltrials_gov")), "id")
    return ttp.where("time_publication_any >= 0").select(
        "id", F.col("time_publication_any").alias("time"), F.col("publication_any").alias("event")).join(terms.dropna(), "id").drop("id")
