"""Declared schemas of the study's raw inputs and a loader for a folder of Parquet tables.

Schemas are declared, never inferred, so a drifted input fails at the scan instead of
silently changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubtrace.sources.csv import read_csv
from pubtrace.sources.snapshots import latest_snapshot_path

MANUAL_RESULTS_FILE = "manual-results.csv"
S, D, B, I, L = T.StringType(), T.DateType(), T.BooleanType(), T.IntegerType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ICTRP_TRIALS = _schema(
    ("index", L), ("trialid", S), ("source_register", S), ("study_type", S),
    ("date_registration", D), ("public_title", S), ("recruitment_status", S),
    ("cross_registrations", S), ("target_enrollment", S), ("phase", S), ("countries", S),
    ("retrospective_registration", B),
)

REGISTRY_SCRAPES = _schema(
    ("trial_id", S), ("trial_status", S), ("pcd", D), ("scd", D), ("relevant_comp_date", D),
    ("tabular_results", I), ("potential_other_results", I), ("scraped_at", T.TimestampNTZType()),
)

MANUAL_TRIALS = _schema(
    ("trialid", S), ("source_register", S), ("clinical_trial", B), ("covid", B), ("withdrawn", B),
    ("rcd", D), ("scd", D),
    *[(f"{family}_{n}", S) for n in (1, 2, 3)
      for family in ("cross_reg", "cross_reg_registry", "cross_reg_source")],
)

RESULT_COLUMNS = ("search_type", "pub_type", "search_engine", "doi", "pmid", "cord_id", "url",
                  "date_publication", "date_completion", "comments")

MANUAL_RESULTS = _schema(
    ("trialid", S), ("search_type", S), ("pub_type", S), ("search_engine", S), ("doi", S),
    ("pmid", S), ("cord_id", S), ("url", S), ("date_publication", D), ("date_completion", D),
    ("comments", S), ("source_file", S),
)

VERIFIED_RESULTS = _schema(
    ("doi", S), ("pmid", S), ("cord_id", S), ("url", S), ("title", S), ("pub_type", S),
    ("date_publication", S), ("date_completion", D), ("trn_1", S), ("trn_2", S),
)

SEARCH_RESPONSES = _schema(
    ("start_date", S), ("end_date", S), ("status", S), ("progress", S), ("duration_in_seconds", S),
    ("finished", S), ("recorded_date", S), ("response_id", S), ("searcher", S), ("trn", S),
    ("results_found", S),
)

SCHEMAS = {
    "ictrp_trials": ICTRP_TRIALS,
    "registry_scrapes": REGISTRY_SCRAPES,
    "manual_trials": MANUAL_TRIALS,
    "manual_results": MANUAL_RESULTS,
    "verified_results": VERIFIED_RESULTS,
    "search_responses": SEARCH_RESPONSES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class StudyInputs:
    """The six raw inputs of one study snapshot, as lazy scans."""

    ictrp_trials: DataFrame
    registry_scrapes: DataFrame
    manual_trials: DataFrame
    manual_results: DataFrame
    verified_results: DataFrame
    search_responses: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "StudyInputs":
        return cls(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})

    @classmethod
    def from_received_files(cls, spark: SparkSession, folder: str) -> "StudyInputs":
        """The inputs as the study receives them: headed CSV files named after the tables.

        Of the dated manual results files (``<date>_manual-results.csv``) the one whose name sorts last is read.
        """
        def read(name: str) -> DataFrame:
            return read_received(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name])

        return cls(manual_results=newest_manual_results(spark, folder), **{n: read(n) for n in SCHEMAS if n != "manual_results"})


def read_received(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A received CSV file, in which an empty text and ``NA`` both mean a missing value."""
    return read_csv(spark, path, schema, missing=("", "NA"))


def newest_manual_results(spark: SparkSession, folder: str) -> DataFrame:
    """The newest dated manual results file in ``folder``, with its name as ``source_file``; raises when there is none."""
    path = latest_snapshot_path(spark, folder, MANUAL_RESULTS_FILE)
    stored = T.StructType([f for f in MANUAL_RESULTS if f.name != "source_file"])
    return read_received(spark, path, stored).withColumn("source_file", F.lit(path.rsplit("/", 1)[-1]))
