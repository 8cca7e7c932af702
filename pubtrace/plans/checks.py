"""Input checks and change tracking: quality counts, unmatched keys, status changes, snapshot diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.functions.identifiers import registry_of, trial_join_key
from pubtrace.functions.values import parse_iso_date
from pubtrace.sources.snapshots import snapshot_date

VERSION_COLUMNS = ("trial_status", "pcd", "scd", "relevant_comp_date", "tabular_results", "potential_other_results")
VALID_YEAR_MONTH_RE = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def repeated_rows(df: DataFrame) -> DataFrame:
    """One-row count of rows beyond the first copy of each identical row (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("n"))


def trial_keys(ictrp: DataFrame) -> DataFrame:
    """Distinct scrape-join keys of the platform records."""
    return ictrp.select(trial_join_key(F.col("trialid")).alias("_key")).distinct()


def unmatched_scrapes(scrapes: DataFrame, ictrp: DataFrame) -> DataFrame:
    """Scraped registry numbers that match no platform record, with their row counts."""
    counts = scrapes.groupBy("trial_id").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = trial_keys(ictrp)
    return counts.join(keys, counts["trial_id"] == keys["_key"], "left_anti")


def manual_outside_platform(manual_trials: DataFrame, ictrp: DataFrame) -> DataFrame:
    """Manually screened trials whose number is not in the platform extract."""
    known = ictrp.select(F.col("trialid").alias("_known")).distinct()
    return manual_trials.join(known, manual_trials["trialid"] == known["_known"], "left_anti") \
        .select("trialid", "source_register")


def quality_report(ictrp: DataFrame, scrapes: DataFrame, manual_trials: DataFrame, newest_manual: DataFrame,
                   verified: DataFrame) -> DataFrame:
    """One row per known data-quality problem with the number of offending rows."""
    def named(name: str, one_row: DataFrame) -> DataFrame:
        return one_row.select(F.lit(name).alias("check"), F.col("n").cast("long").alias("n"))

    known = ictrp.select(F.col("trialid").alias("_known")).distinct()
    unknown = newest_manual.join(known, newest_manual["trialid"] == known["_known"], "left_anti")
    key_repeats = ictrp.distinct().groupBy("trialid", "source_register").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("n"))
    d = F.col("date_publication")
    bad_date = d.isNotNull() & ~d.rlike(VALID_YEAR_MONTH_RE) & parse_iso_date(d).isNull()
    parts = [
        named("ictrp_repeated_rows", repeated_rows(ictrp)),
        named("ictrp_key_repeats", key_repeats),
        named("scrape_repeated_rows", repeated_rows(scrapes)),
        named("scrape_unmatched", unmatched_scrapes(scrapes, ictrp).agg(F.count(F.lit(1)).alias("n"))),
        named("manual_trials_outside_ictrp",
              manual_outside_platform(manual_trials, ictrp).agg(F.count(F.lit(1)).alias("n"))),
        named("results_unknown_trial", unknown.agg(F.count(F.lit(1)).alias("n"))),
        named("results_no_publication_date",
              newest_manual.agg(F.count_if(F.col("date_publication").isNull()).alias("n"))),
        named("verified_bad_date", verified.agg(F.count_if(bad_date).alias("n"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_changes(scrapes: DataFrame) -> DataFrame:
    """Registry numbers whose scraped record changed, with first and last scrape and status."""
    rows = scrapes.distinct()
    versions = rows.groupBy("trial_id", *VERSION_COLUMNS).agg(F.lit(1).alias("_v")) \
        .groupBy("trial_id").agg(F.count(F.lit(1)).alias("n_versions"))
    spans = rows.groupBy("trial_id").agg(
        F.min("scraped_at").alias("first_scraped_at"), F.max("scraped_at").alias("last_scraped_at"),
        F.min_by("trial_status", "scraped_at").alias("first_status"),
        F.max_by("trial_status", "scraped_at").alias("last_status"))
    return versions.where("n_versions >= 2").join(spans, "trial_id").select(
        "trial_id", "n_versions", F.col("first_scraped_at").cast("timestamp"),
        F.col("last_scraped_at").cast("timestamp"), "first_status", "last_status")


def snapshot_diff(manual: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Rows added or removed between the two newest snapshots, compared as multisets.

    The list of snapshot dates (one per delivered file) is the only thing brought to the driver.
    """
    dates = sorted((r["d"] for r in manual.select(snapshot_date(F.col(name_col)).alias("d"))
                    .where(F.col("d").isNotNull()).distinct().collect()), reverse=True)
    if not dates:
        raise FileNotFoundError(f"no dated snapshot in column {name_col!r}")
    newest = dates[0]
    previous = dates[1] if len(dates) > 1 else None
    cols = [c for c in manual.columns if c != name_col]
    snap = snapshot_date(F.col(name_col))
    # A prefix match reaches the scan, unlike a comparison of the extracted date.
    scoped = manual.where(F.col(name_col).startswith(newest) | F.col(name_col).startswith(previous or newest))
    per_row = scoped.groupBy(*cols).agg(
        F.count_if(snap == newest).alias("_new"),
        (F.count_if(snap == previous) if previous else F.lit(0).cast("long")).alias("_old"))
    diff = per_row.where(F.col("_new") != F.col("_old"))
    return diff.select(
        F.when(F.col("_new") > F.col("_old"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("_new") - F.col("_old")).cast("long").alias("n"), *cols)


def registration_numbers(ictrp: DataFrame, manual_trials: DataFrame, manual_results: DataFrame,
                         verified: DataFrame) -> DataFrame:
    """Every distinct registration number in the inputs with its registry by shape."""
    listed = ictrp.where(F.col("cross_registrations").isNotNull()).select(
        F.explode(F.split(F.col("cross_registrations"), "; ", -1)).alias("trn")).where(F.col("trn") != "None")
    parts = [ictrp.select(F.col("trialid").alias("trn")), listed,
             *[manual_trials.select(F.col(f"cross_reg_{n}").alias("trn")) for n in (1, 2, 3)],
             manual_results.select(F.col("trialid").alias("trn")),
             verified.select(F.col("trn_1").alias("trn")), verified.select(F.col("trn_2").alias("trn"))]
    numbers = parts[0]
    for p in parts[1:]:
        numbers = numbers.unionByName(p)
    return numbers.where(F.col("trn").isNotNull()).distinct().select("trn", registry_of(F.col("trn")).alias("registry"))

