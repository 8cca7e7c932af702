"""Session helpers: a tuned local session for tests and tools, and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, ANSI semantics, adaptive execution with skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def get_session(master: str = "local[*]", app_name: str = "pubtrace",
                shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster, pass the cluster's master and leave ``shuffle_partitions`` to the
    deployment (roughly input bytes / 128 MB); locally it matches the core count.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    A cluster must name one, since executors may be lost and lineage is cut there.
    Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) before running jobs that cut lineage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pubtrace-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for tables that jobs publish: ``pubtrace.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get("pubtrace.output.dir", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # Checkpoint folders end in a per-application id; publish one level up so reruns can resume.
    return os.path.dirname(base) + "/pubtrace-output" if base.count("/") > 1 else base + "/pubtrace-output"


def materialize(df, name: str = "table", columnar: bool = True):
    """Write ``df`` to the shared checkpoint folder now and continue from the written copy.

    Used for tables that later steps read again: it cuts their lineage, so plans stay small and
    a lost executor re-reads the written copy instead of recomputing the pipeline.
    ``columnar`` tables (wide ones that later scans read selectively, such as trials and
    results) are written as Parquet, so those scans read only the columns and row groups they
    need; narrow or derived tables use a reliable RDD checkpoint, which has less fixed cost.
    Each call writes a fresh folder; nothing is overwritten or removed.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark).rstrip("/")
    if not columnar:
        return df.checkpoint(eager=True)
    path = f"{base}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    # The schema is known, so reading back needs no footer scan.
    return spark.read.schema(df.schema).parquet(path)


def size_shuffle_partitions(spark: SparkSession, paths: list[str], target_bytes: int = 128 * 1024 * 1024,
                            expansion: float = 3.0) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the input files and return it.

    Compressed Parquet grows when decoded into shuffle rows, so the input bytes are scaled by
    ``expansion`` and divided into ``target_bytes`` pieces, never fewer than the cores available.
    Only the file listing is read. Adaptive execution still coalesces small partitions and
    splits skewed ones at run time; this sets the starting point so partitions fit in memory.
    """
    sizes = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .selectExpr("sum(length) AS bytes").first()["bytes"] or 0)
    n = max(spark.sparkContext.defaultParallelism, int(sizes * expansion // target_bytes) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return n
