"""Incremental jobs over arriving files: results intake, search progress and registry scrapes.

Each job is a Structured Streaming aggregation whose state lives in the checkpoint folder, so
a restart resumes where it stopped, and rows are never dropped for arriving late (no
watermark: state is keyed by small, bounded grouping keys). Updated rows of each micro-batch
go to a keyed table: the batch is written under its batch id (a replayed batch that already
completed is skipped, so nothing is doubled), and readers keep each key's row from the newest
batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubtrace.operators.skew import salted_join
from pubtrace.plans.results import MATCHED_TRN
from pubtrace.plans.survey import daily_progress, responses
from pubtrace.sources.files import path_exists


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path``.

    ``path`` is a folder (or glob) that new files land in. A single file is watched through a
    glob that matches only itself, since file streams need a folder or a pattern.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def keyed_table_writer(table_path: str):
    """``foreachBatch`` sink writing each batch's updated rows under ``batch_id=<n>`` (idempotent).

    A batch replayed after a stop is skipped when its folder was completed (``_SUCCESS``); only
    an incomplete folder of that same batch, written by this stream, is replaced.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_path.rstrip('/')}/batch_id={batch_id}"
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        batch.write.mode("overwrite").parquet(target)
    return write


def read_keyed_table(spark: SparkSession, table_path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current rows of a keyed table: per key, the row written by the newest batch."""
    values = [f.name for f in schema.fields if f.name not in keys]
    try:
        rows = spark.read.parquet(table_path)
    except Exception as err:  # nothing written yet: no batch produced rows
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*schema.names)


def run_to_keyed_table(aggregated: DataFrame, root: str, keys: Sequence[str], once: bool = True) -> DataFrame:
    """Run a streaming aggregation into the keyed table under ``root``; return the table's current rows.

    With ``once`` the query processes everything available and stops (``availableNow``); a later
    run resumes from the checkpoint and only reads files it has not seen.
    """
    spark = aggregated.sparkSession
    table_path = f"{root.rstrip('/')}/table"
    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
             .foreachBatch(keyed_table_writer(table_path)))
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime="30 seconds")
    handle = query.start()
    if not once:
        return handle
    handle.awaitTermination()
    return read_keyed_table(spark, table_path, keys, aggregated.schema)


def results_intake(manual_stream: DataFrame, trial_keys: DataFrame, hot: list = ()) -> DataFrame:
    """Running counts of arriving manual results per (snapshot file, trial, trn, publication type).

    Each arriving row is linked to the static trials table by number (stream-static join);
    ``hot`` numbers (for example those hot in the current snapshot) are split over salted
    sub-keys so a batch full of one trial's rows is spread over many tasks.
    """
    keys = trial_keys.select("id", F.col("trialid").alias("_link_trialid"))
    linked = salted_join(manual_stream, keys, "trialid", "_link_trialid", "left", list(hot))
    trn = F.when(F.col("id").isNotNull(), F.lit(MATCHED_TRN)).otherwise(F.col("trialid"))
    return linked.groupBy("source_file", "id", trn.alias("trn"), "pub_type").agg(F.count(F.lit(1)).alias("n"))


def search_progress(survey_stream: DataFrame) -> DataFrame:
    """Running daily responses and finished searches per searcher."""
    return daily_progress(responses(survey_stream))


SCRAPE_VALUES = ("scraped_at", "trial_status", "pcd", "scd", "relevant_comp_date", "tabular_results",
                 "potential_other_results")


def first_scrapes(scrape_stream: DataFrame) -> DataFrame:
    """One current record per registry number: its earliest scrape (state keeps one struct per number)."""
    first = scrape_stream.groupBy("trial_id").agg(F.min(F.struct(*SCRAPE_VALUES)).alias("_first"))
    return first.select("trial_id", *[F.col("_first")[c].alias(c) for c in SCRAPE_VALUES])
