"""Results: publications found per trial, linked to trial ids.

Manual search results are linked by registration number; verified results that name no
number and are not already among the manual results are appended as unlinked rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.functions.identifiers import canonical_registration
from pubtrace.functions.values import complete_partial_date
from pubtrace.operators.relational import anti_join_null_equal, exclude_rows, exists_flag
from pubtrace.operators.skew import hot_keys, salted_join
from pubtrace.plans.trials import trial_keys
from pubtrace.session import materialize
from pubtrace.sources.tables import RESULT_COLUMNS, SCHEMAS, newest_manual_results, read_received

MATCHED_TRN = "see `trials`"
NO_TRN = "no TRN found"
RESULT_ORDER = ("id", "trn", *RESULT_COLUMNS)


def link_manual(manual: DataFrame, trial_keys: DataFrame, hot: list = (), facts: Sequence[str] = ()) -> DataFrame:
    """One row per (manual row, trial with equal ``trialid``), or one unlinked row with NULL id.

    ``trial_keys`` is ``(id, trialid)`` and the columns ``facts``, which each result takes over from its trial. The results side is the big, skewed one (a single trial
    can hold a large share of rows): ``hot`` trial numbers are split over salted sub-keys so no
    task receives a hot number's rows alone.
    """
    keys = trial_keys.select("id", F.col("trialid").alias("_link_trialid"), *facts)
    linked = salted_join(manual, keys, "trialid", "_link_trialid", "left", list(hot)).drop("_link_trialid")
    trn = F.when(F.col("id").isNotNull(), F.lit(MATCHED_TRN)).otherwise(F.col("trialid"))
    return linked.select("id", trn.alias("trn"), *RESULT_COLUMNS, *facts)


def unseen_verified(verified: DataFrame, manual: DataFrame, null_matches: bool) -> DataFrame:
    """Verified rows without a number whose DOI and PMID are both absent from ``manual``.

    With ``null_matches`` a NULL identifier matches a NULL one (the study's linkage rule), else
    NULL matches nothing.
    """
    candidates = verified.where(F.col("trn_1").isNull())
    if null_matches:
        return anti_join_null_equal(anti_join_null_equal(candidates, manual, "doi"), manual, "pmid")
    return without_known_paper(candidates, manual)


def without_known_paper(rows: DataFrame, manual: DataFrame) -> DataFrame:
    """Rows that share neither a DOI nor a PMID with ``manual``; NULL matches nothing."""
    for key in ("doi", "pmid"):
        known = manual.select(F.col(key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
        rows = rows.join(known, rows[key] == known["_known"], "left_anti")
    return rows


def results_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The results table from received CSV files: the newest dated manual results, linked to the platform's trials.

    ``folder`` holds ``<date>_manual-results.csv`` files, ``ictrp_trials.csv`` and ``verified_results.csv``. Older manual
    files change nothing. Raises when there is no manual results file.
    """
    # Each table is needed several times, and its files are parsed once.
    manual = materialize(newest_manual_results(spark, folder).drop("source_file"), "received_results")
    ictrp, verified = (read_received(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name]) for name in ("ictrp_trials", "verified_results"))
    numbers = materialize(ictrp.select("index", "trialid"), "received_trials")
    return link_results(manual, verified, trial_keys(numbers), hot_keys(manual.select("trialid"), "trialid"))


def without_known_errors(manual: DataFrame, errors: DataFrame) -> DataFrame:
    """Manual rows left after removing those whose completion date is known to be wrong.

    ``errors`` lists their papers in a column ``doi``. A row with a completion date and no DOI is removed as well,
    since the list can't clear it; a row without a completion date always stays.
    """
    listed = exists_flag(manual, errors, "doi", "_listed")
    rule = F.col("date_completion").isNotNull() & F.when(F.col("doi").isNotNull(), F.col("_listed"))
    return exclude_rows(listed, rule).drop("_listed")


def recovered_verified(verified: DataFrame, manual: DataFrame, registrations: DataFrame) -> DataFrame:
    """Verified results that name a number but aren't among ``manual``, linked through any of their numbers.

    ``registrations`` holds one row per number. One row per paper and distinct trial that its numbers reach, with the
    number as stored that led there (the first when both do), or one row with NULL id. Repeated papers stay repeated,
    since each number is looked up on the paper's own row. Hot numbers are split over salted sub-keys.
    """
    rows = without_known_paper(verified.where(F.col("trn_1").isNotNull() | F.col("trn_2").isNotNull()), manual)
    rows = rows.select("doi", "pmid", "pub_type", complete_partial_date(F.col("date_publication")).alias("date_publication"),
                       "date_completion", "trn_1", "trn_2")
    for n in (1, 2):
        rows = rows.withColumn("_number", canonical_registration(F.col(f"trn_{n}")))
        trials = registrations.select(F.col("trn").alias("_trn"), F.col("id").alias(f"_id_{n}"))
        rows = salted_join(rows, trials, "_number", "_trn", "left", hot_keys(rows.select("_number"), "_number")).drop("_number", "_trn")
    first, second = (F.struct(F.col(f"_id_{n}").alias("id"), F.col(f"trn_{n}").alias("trn")) for n in (1, 2))
    reached = F.array_compact(F.array(F.when(F.col("_id_1").isNotNull(), first),
                                      F.when(F.col("_id_2").isNotNull() & ~F.col("_id_2").eqNullSafe(F.col("_id_1")), second)))
    nowhere = F.array(F.struct(F.lit(None).cast("string").alias("id"), F.coalesce("trn_1", "trn_2").alias("trn")))
    linked = rows.select("*", F.inline(F.when(F.size(reached) > 0, reached).otherwise(nowhere)))
    return linked.select("id", "trn", "doi", "pmid", "pub_type", "date_publication", "date_completion")


def link_results(manual: DataFrame, verified: DataFrame, trial_keys: DataFrame, hot: list = (),
                 facts: Sequence[str] = ()) -> DataFrame:
    """The results table: linked manual rows plus unseen verified rows as ``no TRN found``.

    ``facts`` names further columns of ``trial_keys`` to add; they are NULL where a result has no trial.
    """
    linked = link_manual(manual, trial_keys, hot, facts)
    extra = unseen_verified(verified, manual, null_matches=True).select(
        F.lit(None).cast("string").alias("id"), F.lit(NO_TRN).alias("trn"),
        F.lit("results_check").alias("search_type"), "pub_type",
        F.lit(None).cast("string").alias("search_engine"), "doi", "pmid", "cord_id", "url",
        complete_partial_date(F.col("date_publication")).alias("date_publication"),
        "date_completion", F.lit(None).cast("string").alias("comments"))
    return linked.unionByName(extra, allowMissingColumns=bool(facts)).select(*RESULT_ORDER, *facts)


def quarantine_rules(snapshot_date: str, pub_types, search_types):
    """Ordered validity rules for manual result rows: (reason, broken-when condition)."""
    return [
        ("bad_pub_type", ~F.coalesce(F.col("pub_type").isin(list(pub_types)), F.lit(False))),
        ("bad_search_type", ~F.coalesce(F.col("search_type").isin(list(search_types)), F.lit(False))),
        ("no_publication_date", F.col("date_publication").isNull()),
        ("published_after_snapshot", F.coalesce(F.col("date_publication") > F.to_date(F.lit(snapshot_date)),
                                                F.lit(False))),
    ]


def split_quarantine(rows: DataFrame, rules) -> DataFrame:
    """Tag each row with the first rule it breaks (``reason``; NULL when it breaks none)."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return rows.withColumn("reason", reason)
