"""Stage tables: Parquet written to a run-private staging folder, then renamed into place.

A stage is either complete or absent; an existing final folder means the stage is done.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def move_parts(spark: SparkSession, staging: str, final: str, ending: str, new_ending: str) -> None:
    """Make the folder ``staging`` of part files ``final``, with ``new_ending`` in place of their names' ``ending``.

    The parts are renamed before the folder is, so ``final`` appears whole.
    """
    fs, source, jvm = _fs(spark, staging)
    for status in fs.listStatus(source):
        part = status.getPath()
        if part.getName().endswith(ending):
            renamed = jvm.org.apache.hadoop.fs.Path(source, part.getName().removesuffix(ending) + new_ending)
            if not fs.rename(part, renamed):
                raise IOError(f"could not rename {part}")
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(final)):
        raise IOError(f"could not move {staging} to {final}")


def write_stage(df: DataFrame, root: str, stage: str) -> str:
    """Write a stage table atomically: to a fresh staging folder, then one rename into place.

    Returns the final path. A half-written attempt never becomes visible under the final name;
    its staging folder (unique to the attempt) is simply left behind.
    """
    spark = df.sparkSession
    final = f"{root.rstrip('/')}/{stage}"
    staging = f"{root.rstrip('/')}/_staging/{stage}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src, jvm = _fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise IOError(f"could not move stage {stage!r} into place at {final}")
    return final


def read_stage(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """The table a finished stage wrote."""
    return spark.read.parquet(f"{root.rstrip('/')}/{stage}")


def input_fingerprint(spark: SparkSession, data_dir: str, names) -> str:
    """The ``fingerprint`` of the named tables' files."""
    return fingerprint(spark, [f"{data_dir.rstrip('/')}/{n}.parquet" for n in names])


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the paths, sizes and modification times of all files below ``paths`` (listing only, one row to the driver)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
               .select(F.xxhash64("path", "length", "modificationTime").alias("file"), "length")
               .agg(F.count("*"), F.sum("length"), F.bit_xor("file"), F.bit_xor(F.xxhash64("file"))).first())
    text = "|".join(map(str, listing))
    return hashlib.sha1(text.encode()).hexdigest()[:16]
