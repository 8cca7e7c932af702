"""Jobs that publish files write what they return; the command line keeps builds of different inputs apart."""

import glob
import shutil
from collections import Counter

import pytest

from pubtrace import cli
from pubtrace import queries as Q
from pubtrace.sources.csv import read_csv

JOBS = {"time_to_publication": "kaplan-meier-time-to-pub", "time_to_publication_3mo": "kaplan-meier-time-to-pub_3-mo",
        "duplicate_trial_map": "duplicate-trials", "excluded_cross_registrations": "cd-excluded-cross-registrations",
        "publication_route_sets": "pub-type-sets"}


@pytest.fixture()
def out(spark, scratch):
    spark.conf.set("pubtrace.output.dir", scratch)
    yield scratch
    spark.conf.unset("pubtrace.output.dir")


@pytest.mark.parametrize("job,name", JOBS.items())
def test_published_csv_holds_the_returned_rows(spark, data_root, out, job, name):
    df = getattr(Q, job)(spark, f"{data_root}/sf0.01")
    rows = Counter(map(tuple, df.collect()))
    path = next(p for p in glob.glob(f"{out}/*") if p.rsplit("/", 1)[1][:-33] == name)
    assert rows and Counter(map(tuple, read_csv(spark, path, df.schema).collect())) == rows


def test_quarantine_writes_both_tables(spark, data_root, out):
    n = Q.quarantine_invalid_results(spark, f"{data_root}/sf0.001").count()
    accepted, bad = (spark.read.parquet(glob.glob(f"{out}/quarantine-*/manual-results-{k}")[0]) for k in ("accepted", "quarantined"))
    assert bad.count() == n and "reason" not in accepted.columns
    assert accepted.count() + n == Q.latest_manual_results(spark, f"{data_root}/sf0.001").count()


def test_command_line_writes_report_files_and_separates_builds(spark, data_root, scratch, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    cli.main(["export", "--data", f"{data_root}/sf0.001", "--out", f"{scratch}/report"])
    assert len(glob.glob(f"{scratch}/report/*/_SUCCESS")) == 7
    copy = f"{scratch}/copy"
    shutil.copytree(f"{data_root}/sf0.001", copy)
    for data in (f"{data_root}/sf0.001", copy):
        cli.main(["build", "--data", data, "--out", f"{scratch}/db"])
    assert len(glob.glob(f"{scratch}/db/*/deduped_results")) == 2
