"""Gapless, ordered numbering of rows that never funnels a whole table or group into one task.

``row_number()`` over a window without a partition (or over one hot partition key) sorts
all of its rows in a single task. Here the rows are range-partitioned on the full sort key,
so one key's rows may span many slices; each slice numbers its rows locally and a small
table of per-slice counts supplies the offsets. The slice assignment is written to the
session's checkpoint folder so that a lost executor re-reads the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubtrace.session import checkpoint_dir, materialize

_SLICE = "_seq_slice"
_LOCAL = "_seq_local"
_OFFSET = "_seq_offset"
_COUNT = "_seq_count"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (),
                name: str = "row_number", slices: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order, restarting per ``partition_by`` group.

    ``order_by`` must order rows totally within a group (add a unique tie-breaker), so the
    numbers do not depend on partitioning. Sort expressions such as
    ``F.col('x').asc_nulls_last()`` are accepted.

    Groups of any size are numbered alike, so a hot group spreads over many tasks.
    """
    spark = df.sparkSession
    group = [F.col(c) for c in partition_by]
    order = [_as_col(c) for c in order_by]
    checkpoint_dir(spark)
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(df.repartitionByRange(n_slices, *group, *order)
                         .withColumn(_SLICE, F.spark_partition_id()), "slices", columnar=False)
    local = sliced.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_SLICE, *partition_by).orderBy(*order)))
    sizes = sliced.groupBy(_SLICE, *partition_by).agg(F.count(F.lit(1)).alias(_COUNT))
    earlier = Window.partitionBy(*partition_by).orderBy(_SLICE) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(_SLICE).alias("_o_slice"), *[F.col(c).alias(f"_o_{c}") for c in partition_by],
                           F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))
    # NULL is a group of its own, so group keys are matched NULL-safely.
    cond = [local[_SLICE] == offsets["_o_slice"]] + [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_by]
    return (local.join(offsets, cond)
            .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
            .drop(_SLICE, _LOCAL, _OFFSET, "_o_slice", *[f"_o_{c}" for c in partition_by]))


def prefixed_ids(df: DataFrame, order_col: str, prefix: str, width: int = 5,
                 name: str = "id") -> DataFrame:
    """Gapless ids such as ``tri00001`` in ``order_col`` order; wider numbers are never cut."""
    numbered = number_rows(df, [order_col], name="_seq_rank")
    return numbered.withColumn(name, F.format_string(f"{prefix}%0{width}d", F.col("_seq_rank"))) \
        .drop("_seq_rank")
