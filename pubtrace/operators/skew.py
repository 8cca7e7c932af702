"""Joins that stay balanced when one key holds a large share of the rows.

Hot keys are found with one partial aggregation: keys holding at least ``share`` of the rows.
There can be at most ``1 / share`` of them, so the list is small by construction and is used
as a literal. Rows of the big side with a hot key are spread over ``salts`` sub-keys by a
deterministic hash of the row (a retried task re-creates the same split); rows of the small
side with a hot key are repeated once per salt. Every other key joins as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-NULL keys holding at least ``share`` of the rows (at most ``1 / share`` keys).

    One aggregation with a grand-total row (``rollup``) and a top-k read: only the total and
    the ``1 / share`` largest keys reach the driver.
    """
    counts = df.rollup(key).agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_total"))
    top = counts.orderBy(F.col("_total").desc(), F.col("_n").desc()).limit(int(1 / share) + 1).collect()
    total = next((r["_n"] for r in top if r["_total"] == 1), 0)
    return [r[key] for r in top if r["_total"] == 0 and r[key] is not None and r["_n"] >= share * total]


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str,
                hot: list, salts: int = SALTS) -> DataFrame:
    """``big.join(small, big[big_key] == small[small_key], how)`` with hot keys split ``salts`` ways.

    ``how`` is one of ``left``, ``inner``, ``left_semi``, ``left_anti`` (the big side is kept
    on the left). The result has the columns the plain join would have. NULL keys match nothing
    and are split in the same way.
    """
    is_hot_big = F.col(big_key).isin(hot) | F.col(big_key).isNull()
    salt_big = F.when(is_hot_big, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    b = big.withColumn("_salt_b", F.coalesce(salt_big, F.lit(0)).cast("int"))
    spread = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    s = small.withColumn("_salt_s", F.explode(spread))
    cond = (b[big_key] == s[small_key]) & (b["_salt_b"] == s["_salt_s"])
    out = b.join(s, cond, how).drop("_salt_b")
    return out.drop("_salt_s") if "_salt_s" in out.columns else out
