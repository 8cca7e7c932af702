"""Report exports: the files the study publishes besides the database tables.

Headed CSV (``NA``, ``TRUE``/``FALSE``, ISO dates) for the time-to-publication tables, the
duplicate map used in the next round of registry de-duplication, the excluded
cross-registrations and the publication-route sets; Parquet for the quarantine split of the
newest manual results (accepted rows feed the results build, quarantined rows keep a reason).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.config import PUB_TYPES, SEARCH_TYPES
from pubtrace.plans import report, results, sensitivity
from pubtrace.plans.study import Study
from pubtrace.session import materialize
from pubtrace.sources.csv import write_csv


def quarantine_split(study: Study) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)`` newest-snapshot manual results; quarantined rows carry ``reason``."""
    tagged = results.split_quarantine(study.latest_manual, results.quarantine_rules(
        study.newest_snapshot, PUB_TYPES, SEARCH_TYPES))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def report_tables(study: Study) -> dict[str, Callable[[], DataFrame]]:
    """The report's CSV files by name, each with a function that builds its table."""
    return {
        "kaplan-meier-time-to-pub": lambda: study.time_to_publication,
        "kaplan-meier-time-to-pub_3-mo": lambda: study.time_to_publication_3mo,
        "duplicate-trials": lambda: study.duplicate_map,
        "cd-excluded-cross-registrations": lambda: sensitivity.excluded_cross_registrations(study.trials, study.deduplicated_registrations),
        "pub-type-sets": lambda: report.route_sets(study.included_results),
    }


def published(study: Study, name: str, out_dir: str) -> DataFrame:
    """Write one of the report's tables as headed CSV to a new folder in ``out_dir`` and return its rows."""
    table = materialize(report_tables(study)[name](), "published", columnar=False)
    write_csv(table, f"{out_dir.rstrip('/')}/{name}-{uuid.uuid4().hex}")
    return table


def quarantined(study: Study, out_dir: str) -> DataFrame:
    """Write accepted and quarantined manual results to tables of their own in ``out_dir``; return the quarantined ones."""
    return write_quarantine(study, f"{out_dir.rstrip('/')}/quarantine-{uuid.uuid4().hex}")[1]


def write_quarantine(study: Study, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the two tables of ``quarantine_split`` under ``out_dir`` and return them as written."""
    written = []
    for name, df in zip(("manual-results-accepted", "manual-results-quarantined"), quarantine_split(study), strict=True):
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written.append(df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/{name}"))
    return written[0], written[1]


def write_report_files(study: Study, out_dir: str) -> dict[str, str]:
    """Write every export under ``out_dir`` (a folder without these exports yet); return name -> path."""
    out = out_dir.rstrip("/")
    paths = {}
    for name, table in report_tables(study).items():
        paths[name] = f"{out}/{name}"
        write_csv(table(), paths[name])
    write_quarantine(study, out)
    return paths | {name: f"{out}/{name}" for name in ("manual-results-accepted", "manual-results-quarantined")}
