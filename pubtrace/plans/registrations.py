"""Registrations: every registration number of each trial, one row per (trial, number).

All candidates of a trial come from the trial's own row (its platform number, the manual
slots and the delimited cross-registration list), so they are assembled, de-duplicated and
numbered inside that row with array functions: no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.functions.identifiers import canonical_registration, registry_of

SLOTS = (1, 2, 3)
LIST_SEPARATOR = "; "
NO_LIST = "None"


def _candidate(trn, source):
    return F.struct(trn.alias("trn"), source.alias("source"))


def registration_candidates(trials: DataFrame) -> DataFrame:
    """``(id, candidates)``: the ordered candidate array of every trial.

    Order: the platform number, manual slots 1-3, then the items of the cross-registration
    list. Only the first two kinds are canonicalized; list items stay verbatim.
    """
    primary = F.array(_candidate(canonical_registration(F.col("trialid")), F.lit("ictrp")))
    slots = F.array(*[_candidate(canonical_registration(F.col(f"cross_reg_{n}")), F.col(f"cross_reg_source_{n}"))
                      for n in SLOTS])
    listed = F.when(F.col("cross_registrations").isNull() | (F.col("cross_registrations") == NO_LIST),
                    F.array().cast("array<string>")) \
        .otherwise(F.split(F.col("cross_registrations"), LIST_SEPARATOR, -1))
    items = F.transform(F.filter(listed, lambda x: x != NO_LIST), lambda x: _candidate(x, F.lit("ictrp")))
    every = F.filter(F.concat(primary, slots, items), lambda c: c["trn"].isNotNull())
    return trials.select("id", every.alias("candidates"))


def build_registrations(trials: DataFrame) -> DataFrame:
    """``(id, n_trn, source, trn, registry)``; per (id, trn) the first candidate wins."""
    cands = registration_candidates(trials)
    numbers = F.transform(F.col("candidates"), lambda c: c["trn"])
    first_seen = F.filter(F.col("candidates"),
                          lambda c, i: F.array_position(numbers, c["trn"]) == i + 1)
    kept = cands.select("id", F.posexplode(first_seen).alias("pos", "c"))
    return kept.select(
        "id", (F.col("pos") + 1).cast("int").alias("n_trn"), F.col("c.source").alias("source"),
        F.col("c.trn").alias("trn"), registry_of(F.col("c.trn")).alias("registry"))


def cross_registration_list(records: DataFrame) -> DataFrame:
    """Platform cross-registration lists split into ``(index, trialid, position, trn)``, verbatim."""
    has_list = F.col("cross_registrations").isNotNull() & (F.col("cross_registrations") != NO_LIST)
    return records.where(has_list).select(
        "index", "trialid", F.posexplode(F.split(F.col("cross_registrations"), LIST_SEPARATOR, -1)).alias("p", "trn")
    ).select("index", "trialid", (F.col("p") + 1).cast("int").alias("position"), "trn")


def manual_slots(manual_trials: DataFrame) -> DataFrame:
    """The manual record's numbered registration families as rows; slot 0 is the record's own number."""
    slot_structs = [F.struct(F.lit(0).alias("slot"), F.col("trialid").alias("trn"),
                             F.col("source_register").alias("registry"), F.lit("manual_primary").alias("source"))]
    slot_structs += [F.struct(F.lit(n).alias("slot"), F.col(f"cross_reg_{n}").alias("trn"),
                              F.col(f"cross_reg_registry_{n}").alias("registry"),
                              F.col(f"cross_reg_source_{n}").alias("source")) for n in SLOTS]
    return (manual_trials.select("trialid", F.inline(F.array(*slot_structs)))
            .where(F.col("trn").isNotNull())
            .select("trialid", F.col("slot").cast("int"), "trn", "registry", "source"))


def shared_numbers(registrations: DataFrame) -> DataFrame:
    """Registration rows whose number is held by more than one trial, with the number's row count.

    The count is a partial aggregation joined back, so a number shared by a huge group never
    has to be sorted or collected in one task.
    """
    counts = registrations.groupBy("trn").agg(F.count(F.lit(1)).alias("dupe_count")).where("dupe_count > 1")
    return registrations.join(counts, "trn").select("trn", "dupe_count", "id", "n_trn", "source", "registry")
