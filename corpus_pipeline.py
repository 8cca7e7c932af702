"""A training corpus from raw documents: known language, one of each near copy, no benchmarks, no secrets, mixed sources.

Every stage takes the documents that the stage before kept, and returns documents; the last returns the mix,
with the shard and the place of every text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.llm.columns import free_name
from pubtrace.llm.decontamination import find_leaks
from pubtrace.llm.languages import UNKNOWN, fit_on, language_of
from pubtrace.llm.mixing import mixed_texts
from pubtrace.llm.secrets import redacted, significance_limit, with_secrets
from pubtrace.llm.similarity_join import near_duplicates
from pubtrace.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a language: any letters, and one language clearly ahead."""
    found = free_name(docs, "found")
    return docs.withColumn(found, language_of(fit_on(docs), spark)).filter((F.col(f"{found}.language") != UNKNOWN) & (F.col(f"{found}.score") >= 0.5)).drop(found)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts: the one with the least id."""
    extra = near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; no document goes."""
    spans = free_name(docs, "spans")
    clean = with_secrets(docs, significance_limit(docs), spans).withColumn("text", redacted(F.col("text"), F.col(spans))).drop(spans)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the final mix of sources."""
    return mixed_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_texts),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
