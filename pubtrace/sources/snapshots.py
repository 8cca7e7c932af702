"""Dated snapshots: inputs delivered as files named ``<ISO date>_<name>``, newest wins."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_PREFIX_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def snapshot_date(name_col) -> F.Column:
    """The ISO date a snapshot name starts with, as text (NULL when it has none)."""
    return F.nullif(F.regexp_extract(name_col, DATE_PREFIX_RE, 1), F.lit(""))


def newest_snapshot_date(df: DataFrame, name_col: str = "source_file") -> str:
    """The greatest date prefix of ``name_col``; raises when no row names a dated snapshot.

    Reads one column; the answer is then used as a literal filter that reaches the scan.
    """
    newest = df.select(F.max(snapshot_date(F.col(name_col))).alias("d")).first()["d"]
    if newest is None:
        raise FileNotFoundError(f"no dated snapshot in column {name_col!r}")
    return newest


def newest_snapshot_rows(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Rows of the newest snapshot only, every column but ``name_col``; repeats stay."""
    newest = newest_snapshot_date(df, name_col)
    return df.where(F.col(name_col).startswith(newest)).drop(name_col)


def latest_snapshot_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of the file, or folder of part files, in ``folder`` named ``<date>_<name>`` whose name sorts last.

    Lists file names only (no contents are read); raises when none matches.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path"))
    entry = F.regexp_extract("path", rf"^(.*/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_{re.escape(name)})(/[^/]*)?$", 1)
    newest = (files.select(entry.alias("path")).where("path <> ''")
              .agg(F.max_by("path", F.substring_index("path", "/", -1)).alias("path")).first()["path"])
    if newest is None:
        raise FileNotFoundError(f"no dated snapshot '<date>_{name}' in {folder}")
    return newest
