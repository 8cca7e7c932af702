"""Joins and row selection with explicit orders and explicit NULL-key rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exists_flag(df: DataFrame, other: DataFrame, key: str, name: str, other_key: str | None = None) -> DataFrame:
    """Add a never-NULL boolean: does ``df[key]`` occur in ``other``? No fan-out, no collect."""
    present = (other.select(F.col(other_key or key).alias("_exists_key")).where(F.col("_exists_key").isNotNull())
               .distinct().withColumn("_exists", F.lit(True)))
    joined = df.join(present, df[key] == present["_exists_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_exists"), F.lit(False))).drop("_exists_key", "_exists")


def exclude_rows(df: DataFrame, rule: Column, keep_unknown: bool = False) -> DataFrame:
    """Rows that ``rule`` clears. Where the rule is NULL the row is excluded too, unless ``keep_unknown``."""
    return df.where(~F.coalesce(rule, F.lit(False)) if keep_unknown else ~rule)


def anti_join_null_equal(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``other``, where NULL matches NULL.

    The other side is reduced to its distinct keys first, so at most one NULL key row is shuffled
    from it; the NULL-safe equality still plans as an equi-join.
    """
    keys = other.select(F.col(key).alias("_anti_key")).distinct()
    return df.join(keys, df[key].eqNullSafe(keys["_anti_key"]), "left_anti")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The whole first row of each key in an explicit order, as one aggregation.

    ``min_by`` over a struct is a partial (map-side) aggregate, so a hot key is reduced before
    the shuffle instead of being sorted in one task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*value_cols), order).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in value_cols]).select(*df.columns)


def update_rows(base: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                marker: str | None = None, check: bool = True) -> DataFrame:
    """Overwrite ``columns`` of ``base`` rows whose key appears in ``updates``.

    With ``check`` the update keys must be unique and present in ``base``; violations raise
    before any result is produced (the checks run as actions, so they cannot be pruned away).
    ``marker`` names an optional boolean column telling which rows were updated.
    """
    if check:
        repeated = updates.groupBy(key).count().where("count > 1")
        if not repeated.isEmpty():
            raise ValueError(f"update keys repeat on {key!r}")
        missing = updates.join(base.select(key), key, "left_anti")
        if not missing.isEmpty():
            raise ValueError(f"update keys missing from the base on {key!r}")
    upd = updates.select(key, *[F.col(c).alias(f"_upd_{c}") for c in columns]).withColumn("_upd_hit", F.lit(True))
    joined = base.join(upd, key, "left")
    hit = F.coalesce(F.col("_upd_hit"), F.lit(False))
    out = joined.withColumns({c: F.when(hit, F.col(f"_upd_{c}")).otherwise(F.col(c)) for c in columns})
    if marker:
        out = out.withColumn(marker, hit)
    return out.drop("_upd_hit", *[f"_upd_{c}" for c in columns])


def remap_keys(df: DataFrame, mapping: DataFrame, key: str, from_col: str, to_col: str,
               hot: list = ()) -> DataFrame:
    """Re-point ``df[key]`` through ``mapping(from_col -> to_col)``; unmapped keys (and NULL) stay.

    ``hot`` keys of ``df`` are split over salted sub-keys (see ``operators.skew``).
    """
    from pubtrace.operators.skew import salted_join

    m = mapping.select(F.col(from_col).alias("_map_from"), F.col(to_col).alias("_map_to"))
    joined = salted_join(df, m, key, "_map_from", "left", list(hot))
    return joined.withColumn(key, F.coalesce(F.col("_map_to"), F.col(key))).drop("_map_from", "_map_to")
