"""Trials registered more than once: find them, pick a primary, re-point child rows.

A registration number held by several trials marks them as one study. The primary is the
trial whose own number comes from the most preferred registry. Resolution is one hop per
number (``duplicate_map``); ``duplicate_clusters`` follows chains of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.config import REGISTRY_PREFERENCE
from pubtrace.functions.identifiers import registry_of, registry_rank
from pubtrace.operators.graph import connected_components
from pubtrace.operators.relational import first_per_key, remap_keys
from pubtrace.operators.sequence import number_rows
from pubtrace.plans.registrations import shared_numbers
from pubtrace.session import materialize


def duplicate_map(registrations: DataFrame, trials: DataFrame, preference=REGISTRY_PREFERENCE) -> DataFrame:
    """One row per (shared number, trial): rank by the registry of the trial's own number.

    Ranks come from the skew-safe numbering, so a number shared by a very large group is
    ranked across many tasks. The primary is the trial of rank 1, read from the stored numbering.
    """
    shared = shared_numbers(registrations).select("trn", "id")
    members = (shared.join(trials.select("id", "trialid"), "id")
               .withColumn("trialid_registry", registry_of(F.col("trialid")))
               .withColumn("_pref", registry_rank(F.col("trialid_registry"), preference)))
    ranked = number_rows(members, ["_pref", "id"], partition_by=["trn"], name="rank")
    primary = ranked.where(F.col("rank") == 1).select("trn", F.col("id").alias("_primary"))
    is_dupe = F.col("rank") >= 2
    return ranked.join(primary, "trn").select(
        "id", "trialid", "trn", "trialid_registry", F.col("rank").cast("int").alias("rank"),
        is_dupe.alias("is_dupe"), F.when(is_dupe, F.col("_primary")).alias("dupe_primary"))


def duplicate_flags(dmap: DataFrame) -> DataFrame:
    """``(id, dupe_primary)`` for every non-primary trial; the smallest primary when several."""
    return dmap.where("is_dupe").groupBy("id").agg(F.min("dupe_primary").alias("dupe_primary"))


def flag_duplicates(trials: DataFrame, dmap: DataFrame) -> DataFrame:
    """Add never-NULL ``is_dupe`` and ``dupe_primary`` (NULL unless a duplicate) to every trial."""
    return trials.join(duplicate_flags(dmap), "id", "left") \
        .withColumn("is_dupe", F.col("dupe_primary").isNotNull())


def deduplicate_registrations(registrations: DataFrame, dmap: DataFrame,
                              preference=REGISTRY_PREFERENCE) -> DataFrame:
    """Registrations moved to primaries, one row per number, renumbered by registry preference."""
    moved = remap_keys(registrations.withColumn("_orig_id", F.col("id")).withColumn("_orig_n", F.col("n_trn")),
                       duplicate_flags(dmap), "id", "id", "dupe_primary")
    one_per_trn = first_per_key(moved.drop("n_trn"), ["trn"], ["_orig_id", "_orig_n"])
    renumbered = number_rows(one_per_trn, [registry_rank(F.col("registry"), preference), "_orig_id", "_orig_n"],
                             partition_by=["id"], name="n_trn")
    return renumbered.select("id", F.col("n_trn").cast("int").alias("n_trn"), "source", "trn", "registry")


def deduplicate_results(results: DataFrame, dmap: DataFrame, hot: list = ()) -> DataFrame:
    """Results re-pointed from duplicates to their primaries; rows are not merged."""
    return remap_keys(results, duplicate_flags(dmap), "id", "id", "dupe_primary", hot).select(*results.columns)


def duplicate_clusters(registrations: DataFrame, trials: DataFrame, preference=REGISTRY_PREFERENCE) -> DataFrame:
    """Trials linked through shared numbers, chains of any length, with one primary per cluster."""
    edges = materialize(shared_numbers(registrations).select("id", "trn"), "shared_numbers", columnar=False)
    labels = connected_components(edges, "id", "trn")
    members = (labels.join(trials.select("id", "trialid"), "id")
               .withColumn("_pref", registry_rank(registry_of(F.col("trialid")), preference)))
    clusters = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.min_by("id", F.struct("_pref", "id")).alias("primary_id")).where("cluster_size >= 2")
    return members.join(clusters, "component").select(
        "id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long"),
        "primary_id", (F.col("id") == F.col("primary_id")).alias("is_primary"))
