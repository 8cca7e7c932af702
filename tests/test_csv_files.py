"""Received CSV files: exact texts, file order, the newest dated file and the study's results from files alone."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubtrace.plans import results, survey
from pubtrace.plans.study import Study
from pubtrace.sources.csv import read_csv, write_csv
from pubtrace.sources.snapshots import latest_snapshot_path
from pubtrace.sources.tables import SCHEMAS, StudyInputs

# Made-up values that a careless reader or writer would change.
AWKWARD = ["NA", "", None, " edge ", "a,b", 'say "x"', '"', '""', '"NA"', "\n", "two\r\nlines", "end\r", "\\", "\\\"", "漢é😀", "﻿x", "\t", "#", "l1\n\n\"l3\n"]


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("block", [64, 1 << 27])
def test_texts_return_exactly_in_file_order_however_files_are_split(spark, scratch, block):
    rng = random.Random(7)
    rows = [(rng.choice(AWKWARD), i, rng.choice(AWKWARD), rng.choice([True, False, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "a string, i long, b string, flag boolean").coalesce(1)
    write_csv(df, f"{scratch}/t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        back = read_csv(spark, f"{scratch}/t", df.schema, order="_ord").orderBy("_ord").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r)[:4] for r in back] == rows
    assert [r["_ord"] for r in back] == list(range(1, len(rows) + 1))


def test_table_without_rows_keeps_its_header_and_existing_files_stay(spark, scratch):
    empty = spark.createDataFrame([], "a string, b long")
    write_csv(empty, f"{scratch}/t")
    assert spark.read.text(f"{scratch}/t").distinct().collect()[0][0] == "a,b"
    assert read_csv(spark, f"{scratch}/t", empty.schema).count() == 0
    with pytest.raises(FileExistsError):
        write_csv(empty, f"{scratch}/t")


def test_single_files_from_other_systems(spark, scratch):
    with open(f"{scratch}/2020-01-02_x.csv", "w", newline="", encoding="utf-8-sig") as fh:
        fh.write('a,b\r\n1,"x\r\ny"\r\n\r\nNA,NA\r\nbad,"NA"')
    rows = read_csv(spark, f"{scratch}/2020-01-02_x.csv", spark.createDataFrame([], "a long, b string").schema)
    assert _bag(rows) == Counter([(1, "x\r\ny"), (None, None), (None, "NA")])


def test_newest_name_wins_among_files_and_folders(spark, scratch):
    one = spark.range(1).select(F.col("id").cast("string").alias("a"))
    for name in ("2021-02-08_manual-results.csv", "2021-02-09_other-manual-results.csv", "2020-12-14_manual-results.csv", "manual-results.csv"):
        write_csv(one, f"{scratch}/{name}")
    assert latest_snapshot_path(spark, scratch, "manual-results.csv").endswith("/2021-02-08_manual-results.csv")
    with open(f"{scratch}/2021-03-01_manual-results.csv", "w") as fh:
        fh.write("a\n")
    assert latest_snapshot_path(spark, scratch, "manual-results.csv").endswith("/2021-03-01_manual-results.csv")
    with pytest.raises(FileNotFoundError):
        latest_snapshot_path(spark, scratch, "absent.csv")


def test_whole_study_runs_from_received_files(spark, data_root, scratch):
    tables = StudyInputs.from_dir(spark, f"{data_root}/sf0.001")
    for name in SCHEMAS:
        rows = getattr(tables, name)
        if name == "manual_results":
            newest = Study(tables).latest_manual
            write_csv(newest, f"{scratch}/2021-02-08_manual-results.csv")
            write_csv(newest.limit(3), f"{scratch}/2020-12-14_manual-results.csv")
        else:
            write_csv(rows, f"{scratch}/{name}.csv")
    got = Study(StudyInputs.from_received_files(spark, scratch))
    assert _bag(got.included_results) == _bag(Study(tables).included_results)
    assert _bag(results.results_from_files(spark, scratch)) == _bag(Study(tables).results)


def test_survey_file_is_typed_by_position(spark, scratch):
    # Made-up answers; the first response looks like a header but stands after the three leading records.
    text = 'a,b,c,d\nStart Date,Finished,Searcher,Searcher\n"{""ImportId"":1}",x,x,x\nStart Date,True,NA,\n2020-07-01 10:00:00,no,"a, ""b""\n c ",NA\n'
    with open(f"{scratch}/survey.csv", "w") as fh:
        fh.write(text)
    got = survey.responses_from_file(spark, f"{scratch}/survey.csv")
    assert got.dtypes == [("start_date", "timestamp"), ("finished", "boolean"), ("searcher", "string"), ("searcher_2", "string")]
    assert {(str(r[0]), *r[1:]) for r in got.collect()} == {("None", True, None, None), ("2020-07-01 10:00:00", None, 'a, "b"\n c ', None)}
    with open(f"{scratch}/short.csv", "w") as fh:
        fh.write("a,b\nStart Date,Finished\n")
    with pytest.raises(ValueError):
        survey.responses_from_file(spark, f"{scratch}/short.csv")


def test_received_results_are_parsed_once(spark, scratch, data_root, monkeypatch):
    inputs = Study.load(spark, f"{data_root}/sf0.001").inputs
    for name, table in (("ictrp_trials", inputs.ictrp_trials), ("verified_results", inputs.verified_results),
                        ("2021-02-08_manual-results", inputs.manual_results.drop("source_file"))):
        write_csv(table, f"{scratch}/{name}.csv")
    given, link = [], results.link_results
    monkeypatch.setattr(results, "link_results", lambda manual, *args: given.append(manual) or link(manual, *args))
    assert results.results_from_files(spark, scratch).count() > 0
    assert given[0].inputFiles() and all(f.endswith(".parquet") for f in given[0].inputFiles())
