"""One study snapshot: raw inputs plus every derived table, built lazily and reused.

Each property is a lazy DataFrame built once per ``Study``; queries that need the same
intermediate table share the object, so Spark sees one plan and can reuse its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.config import DEFAULT_CONFIG, StudyConfig
from pubtrace.plans import cohort as cohort_plan
from pubtrace.operators.skew import hot_keys
from pubtrace.plans import dedup, registrations, results, sensitivity, timing, trials
from pubtrace.sources.snapshots import newest_snapshot_date
from pubtrace.session import materialize
from pubtrace.sources.tables import StudyInputs


class Study:
    """Inputs of one snapshot plus lazily built, reused derived tables."""

    def __init__(self, inputs: StudyInputs, config: StudyConfig = DEFAULT_CONFIG):
        self.inputs = inputs
        self.config = config

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG) -> "Study":
        return cls(StudyInputs.from_dir(spark, data_dir), config)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.ictrp_trials.sparkSession

    # --- trials -----------------------------------------------------------------------------
    @cached_property
    def trial_ids(self) -> DataFrame:
        return trials.surrogate_ids(self.inputs.ictrp_trials)

    @cached_property
    def trials(self) -> DataFrame:
        """Assembled trials with every input column and the eligibility flags."""
        assembled = trials.assemble_trials(self.inputs.ictrp_trials, self.inputs.registry_scrapes,
                                           self.inputs.manual_trials, self.trial_ids)
        return materialize(trials.eligibility_flags(assembled, self.config), "trials")

    @cached_property
    def trial_keys(self) -> DataFrame:
        """``(id, trialid)`` of every trial."""
        return self.trials.select("id", "trialid")

    # --- registrations ----------------------------------------------------------------------
    @cached_property
    def registrations(self) -> DataFrame:
        needed = self.trials.select("id", "trialid", "cross_registrations",
                                    *[f"cross_reg_{n}" for n in registrations.SLOTS],
                                    *[f"cross_reg_source_{n}" for n in registrations.SLOTS])
        # Read by the duplicate map, the de-duplicated registrations and the clusters: built once.
        return materialize(registrations.build_registrations(needed), "registrations_raw", columnar=False)

    # --- results ----------------------------------------------------------------------------
    @cached_property
    def newest_snapshot(self) -> str:
        return newest_snapshot_date(self.inputs.manual_results)

    @cached_property
    def latest_manual(self) -> DataFrame:
        mr = self.inputs.manual_results
        return mr.where(F.col("source_file").startswith(self.newest_snapshot)).drop("source_file")

    @cached_property
    def hot_trialids(self) -> list:
        """Trial numbers holding at least 1% of the newest manual results (at most 100)."""
        return hot_keys(self.latest_manual.select("trialid"), "trialid")

    @cached_property
    def hot_ids(self) -> list:
        """Trial ids of the hot trial numbers, and the primaries their results move to, for joins by id."""
        if not self.hot_trialids:
            return []
        ids = [r["id"] for r in self.trial_keys.where(F.col("trialid").isin(self.hot_trialids)).collect()]
        primaries = [r["dupe_primary"] for r in dedup.duplicate_flags(self.duplicate_map)
                     .where(F.col("id").isin(ids)).collect()]
        return sorted(set(ids) | set(primaries))

    @cached_property
    def results(self) -> DataFrame:
        return results.link_results(self.latest_manual, self.inputs.verified_results, self.trial_keys,
                                    self.hot_trialids)

    # --- duplicates -------------------------------------------------------------------------
    @cached_property
    def duplicate_map(self) -> DataFrame:
        return materialize(dedup.duplicate_map(self.registrations, self.trial_keys,
                                               self.config.registry_preference), "duplicate_map", columnar=False)

    @cached_property
    def deduplicated_trials(self) -> DataFrame:
        """Flagged trials with ``is_dupe`` and ``dupe_primary``."""
        return dedup.flag_duplicates(self.trials, self.duplicate_map)

    @cached_property
    def deduplicated_registrations(self) -> DataFrame:
        return materialize(dedup.deduplicate_registrations(self.registrations, self.duplicate_map,
                                                           self.config.registry_preference), "registrations")

    @cached_property
    def deduplicated_results(self) -> DataFrame:
        """Results of primary trials. The narrow trial keys are re-pointed first, so the wide results are joined once."""
        return materialize(results.link_results(self.latest_manual, self.inputs.verified_results, self.primary_keys, self.hot_trialids), "results")

    @cached_property
    def primary_keys(self) -> DataFrame:
        """``(id, trialid)`` of every trial, duplicates with the id of their primary."""
        return dedup.deduplicate_results(self.trial_keys, self.duplicate_map)

    @cached_property
    def results_with_facts(self) -> DataFrame:
        """Results of primary trials with that trial's completion date and cohort membership.

        The facts join the narrow trial keys, so linking brings them along. Not stored: a job that reads these rows
        once moves only the rows and columns it asks for.
        """
        keys = self.primary_keys.join(sensitivity.trial_facts(self.trials, self.cohort), "id", "left")
        return results.link_results(self.latest_manual, self.inputs.verified_results, keys, self.hot_trialids, ["rcd_auto", "in_cohort"])

    # --- cohort -----------------------------------------------------------------------------
    @cached_property
    def _screening(self) -> tuple[DataFrame, DataFrame]:
        counts, survivors = cohort_plan.screen_trials(self.deduplicated_trials)
        return counts, materialize(survivors, "cohort", columnar=False)

    @property
    def screening_counts(self) -> DataFrame:
        return self._screening[0]

    @property
    def cohort_trials(self) -> DataFrame:
        """Cohort rows with every trials-table column."""
        return self._screening[1]

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort_plan.cohort_view(self.cohort_trials)

    @cached_property
    def included_results(self) -> DataFrame:
        return cohort_plan.per_protocol(self.deduplicated_results, self.cohort, self.config.publication_cutoff,
                                        hot=self.hot_ids)

    # --- time to publication ----------------------------------------------------------------
    @cached_property
    def time_to_publication(self) -> DataFrame:
        return materialize(timing.time_to_publication(self.cohort, self.deduplicated_results,
                                                      self.config.publication_cutoff, with_interim=True,
                                                      hot=self.hot_ids),
                           "time_to_publication", columnar=False)

    @cached_property
    def time_to_publication_3mo(self) -> DataFrame:
        return timing.time_to_publication(self.cohort, self.deduplicated_results, self.config.followup_cutoff,
                                          with_interim=False, hot=self.hot_ids)

    @cached_property
    def route_subjects(self) -> DataFrame:
        """``(id, route, time, event)`` of the four main routes."""
        return timing.route_subjects(self.time_to_publication)
