"""Small hand-computed cases for headers, number shapes, empty funnels, published text and new input files."""

import os
import shutil

from pyspark.sql import functions as F

from pubtrace import queries
from pubtrace.config import StudyConfig
from pubtrace.functions.identifiers import registry_of
from pubtrace.operators.funnel import screening_funnel
from pubtrace.operators.skew import salted_join
from pubtrace.plans.report import cohort_characteristics
from pubtrace.plans.survey import clean_headers
from pubtrace.sources.csv import read_csv, write_csv


def test_header_names_stay_unique(spark):
    export = spark.createDataFrame([("Start Date", "Searcher", "Searcher", "Searcher 2")], "start_date string, a string, b string, c string")
    assert [r["clean_name"] for r in clean_headers(export).orderBy("position").collect()] == ["start_date", "searcher", "searcher_3", "searcher_2"]


def test_number_before_a_line_break_has_no_registry(spark):
    df = spark.createDataFrame([("NCT01234567",), ("NCT01234567\n",)], "trn string")
    assert [r[0] for r in df.select(registry_of(F.col("trn"))).collect()] == ["ClinicalTrials.gov", None]


def test_empty_funnel_keeps_its_total(spark):
    counts, _ = screening_funnel(spark.createDataFrame([], "x int"), [("positive", F.col("x") > 0)], "all_rows")
    assert [tuple(r) for r in counts.collect()] == [("all_rows", True, 0)]


def test_csv_keeps_spaces_and_microseconds(spark, scratch):
    df = spark.sql("SELECT ' padded ' AS title, TIMESTAMP_NTZ '2021-01-02 03:04:05.678901' AS at")
    write_csv(df, f"{scratch}/out")
    assert read_csv(spark, f"{scratch}/out", df.schema).collect() == df.collect()


def test_null_keys_are_kept_and_split(spark):
    big = spark.range(2000).select(F.when(F.col("id") % 10 == 0, "a").alias("k"), "id")
    joined = salted_join(big, spark.createDataFrame([("a", 1)], "key string, v int"), "k", "key", "left", [])
    assert joined.count() == 2000 and joined.where("v = 1").count() == 200


def test_new_input_file_is_seen(spark, data_root, scratch):
    for name in os.listdir(f"{data_root}/sf0.001"):
        os.makedirs(f"{scratch}/{name}")
        shutil.copy(f"{data_root}/sf0.001/{name}", f"{scratch}/{name}/first.parquet")
    before = queries.latest_manual_results(spark, scratch).count()
    shutil.copy(f"{data_root}/sf0.001/manual_results.parquet", f"{scratch}/manual_results.parquet/second.parquet")
    assert queries.latest_manual_results(spark, scratch).count() == 2 * before > 0


def test_characteristics_list_strata_without_trials(spark):
    cohort = spark.createDataFrame([("a", None), ("b", None)], "id string, target_enrollment int")
    trials = spark.createDataFrame([("a", "1", "France"), ("b", "2", "Italy")], "id string, phase string, countries string")
    registrations = spark.createDataFrame([("a", "X"), ("b", "Y")], "id string, registry string")
    table = cohort_characteristics(cohort, trials, registrations, spark.createDataFrame([], "id string"), StudyConfig())
    sizes = {(r["variable"], r["stratum"]): r["n"] for r in table.where("variable in ('N', 'enrollment')").collect()}
    assert sizes == {("N", "Overall"): 2, ("N", "Without Results"): 2, ("N", "With Results"): 0,
                     ("enrollment", "Overall"): 0, ("enrollment", "Without Results"): 0, ("enrollment", "With Results"): 0}
