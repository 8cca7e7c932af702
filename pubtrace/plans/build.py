"""Build the trial database stage by stage, resuming after a stop, and publish report tables.

Each stage reads the tables earlier stages wrote (not recomputed plans), writes its own table
atomically, and is skipped on a rerun when its table already exists. A stop at any point
therefore leaves only complete stage tables, and a rerun finishes the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.config import DEFAULT_CONFIG, StudyConfig
from pubtrace.operators.skew import hot_keys
from pubtrace.plans import dedup, registrations, results, trials
from pubtrace.sources.csv import read_csv, write_csv
from pubtrace.sources.files import path_exists, read_stage, write_stage
from pubtrace.sources.snapshots import newest_snapshot_rows
from pubtrace.sources.tables import StudyInputs

STAGES = ("trials", "registrations", "results", "duplicates", "deduped_trials", "deduped_registrations",
          "deduped_results")
NUMBERED_SLOT_COLUMNS = tuple(f"{family}_{n}" for n in (1, 2, 3)
                              for family in ("cross_reg", "cross_reg_registry", "cross_reg_source"))


def _stage_builders(inputs: StudyInputs, config: StudyConfig,
                    table: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    def build_trials():
        assembled = trials.assemble_trials(inputs.ictrp_trials, inputs.registry_scrapes, inputs.manual_trials)
        flagged = trials.eligibility_flags(assembled, config)
        trials.assert_unique_key(flagged)
        return flagged

    def build_registrations():
        return registrations.build_registrations(table("trials"))

    def build_results():
        manual = newest_snapshot_rows(inputs.manual_results)
        return results.link_results(manual, inputs.verified_results, table("trials").select("id", "trialid"),
                                    hot_keys(manual.select("trialid"), "trialid"))

    def build_duplicates():
        return dedup.duplicate_map(table("registrations"), table("trials").select("id", "trialid"),
                                   config.registry_preference)

    def build_deduped_trials():
        return dedup.flag_duplicates(table("trials"), table("duplicates")).drop(*NUMBERED_SLOT_COLUMNS)

    def build_deduped_registrations():
        return dedup.deduplicate_registrations(table("registrations"), table("duplicates"),
                                               config.registry_preference)

    def build_deduped_results():
        return dedup.deduplicate_results(table("results"), table("duplicates"), hot_keys(table("results").select("id"), "id"))

    return {"trials": build_trials, "registrations": build_registrations, "results": build_results,
            "duplicates": build_duplicates, "deduped_trials": build_deduped_trials,
            "deduped_registrations": build_deduped_registrations, "deduped_results": build_deduped_results}


def _finished(spark: SparkSession, root: str, stage: str) -> bool:
    """Whether the stage's table is complete: its marker file is written after all rows."""
    return path_exists(spark, f"{root.rstrip('/')}/{stage}/_SUCCESS")


def build_database(spark: SparkSession, inputs: StudyInputs, root: str,
                   config: StudyConfig = DEFAULT_CONFIG, stop_after: str | None = None) -> DataFrame:
    """Run every unfinished stage into ``root``; return ``(stage, n_rows)`` of all finished stages.

    ``stop_after`` ends the run early after that stage (used to rehearse a stop and resume).
    """
    def table(stage: str) -> DataFrame:
        return read_stage(spark, root, stage)

    builders = _stage_builders(inputs, config, table)
    for stage in STAGES:
        if not _finished(spark, root, stage):
            write_stage(builders[stage](), root, stage)
        if stage == stop_after:
            break
    done = [s for s in STAGES if _finished(spark, root, s)]
    counts = None
    for s in done:
        row = table(s).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(s).alias("stage"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def publish_tables(spark: SparkSession, deduped_trials: DataFrame, deduped_registrations: DataFrame,
                   deduped_results: DataFrame, out_dir: str) -> DataFrame:
    """Write trials, registrations and results as headed CSV; return the data rows each file holds.

    Counts come from reading the files back with the tables' schemas, so they check the round trip.
    """
    counts = None
    for name, df in (("trials", deduped_trials), ("registrations", deduped_registrations),
                     ("results", deduped_results)):
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        row = back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
