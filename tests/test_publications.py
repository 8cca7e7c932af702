"""Publications recognised across sources, known errors and recovered results, on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pubtrace.operators.relational import exclude_rows
from pubtrace.plans.publications import catalogue
from pubtrace.plans.results import recovered_verified, without_known_errors

MANUAL = "trialid string, doi string, pmid string, date_publication date"
VERIFIED = "trn_1 string, trn_2 string, doi string, pmid string, date_publication string"


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _catalogue_python(records):
    """Union-find over records that share an identifier."""
    parent = list(range(len(records)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen = {}
    for i, (doi, pmid, _, _) in enumerate(records):
        for key in (("doi", doi), ("pmid", pmid)):
            if key[1] is not None:
                parent[root(i)] = root(seen.setdefault(key, i))
    groups = defaultdict(list)
    for i, r in enumerate(records):
        groups[root(i)].append(r)
    out = Counter()
    for rows in groups.values():
        dois, pmids, dates = ({r[k] for r in rows} - {None} for k in (0, 1, 3))
        trns = {t for r in rows for t in r[2] if t is not None}
        out[(min(dois, default=None), min(pmids, default=None), len(rows), len(dois), len(pmids), len(trns), min(dates, default=None))] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_catalogue_matches_union_find(spark, seed):
    rng = random.Random(seed)

    def identifier(prefix):
        # A third of the records share one identifier; chains and records without any occur too.
        return rng.choice([None, None, f"{prefix}hot", *[f"{prefix}{rng.randrange(60)}" for _ in range(3)]])

    def day():
        return rng.choice([None, dt.date(2020, 3, 1) + dt.timedelta(rng.randrange(90))])

    manual = [(rng.choice([None, "T1", "T2", "T3"]), identifier("10.1/a"), identifier("7"), day()) for _ in range(90)]
    manual += [manual[0]] * 3
    verified = [(rng.choice([None, "T1", "T4"]), rng.choice([None, "T4", "T5"]), identifier("10.1/a"), identifier("7"), day()) for _ in range(60)]
    got = catalogue(
        spark.createDataFrame([(t, d and f" {d.upper()} ", p and f"{p} ", day) for t, d, p, day in manual], MANUAL),
        spark.createDataFrame([(a, b, d or "  ", p, day and day.isoformat()) for a, b, d, p, day in verified], VERIFIED))
    records = [(d, p, [t], day) for t, d, p, day in manual] + [(d, p, [a, b], day) for a, b, d, p, day in verified]
    assert _bag(got) == _catalogue_python(records)


def test_catalogue_of_no_records(spark):
    assert catalogue(spark.createDataFrame([], MANUAL), spark.createDataFrame([], VERIFIED)).count() == 0


def test_exclusion_drops_or_keeps_unknown_rows(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    assert _bag(exclude_rows(df, F.col("x") > 3)) == Counter([(1,)])
    assert _bag(exclude_rows(df, F.col("x") > 3, keep_unknown=True)) == Counter([(1,), (None,)])


def test_known_errors_leave_undated_rows(spark):
    day = dt.date(2020, 5, 1)
    rows = [("a", day), ("a", None), ("b", day), ("b", day), (None, day), (None, None)]
    manual = spark.createDataFrame(rows, "doi string, date_completion date")
    kept = without_known_errors(manual, spark.createDataFrame([("a",), ("a",), (None,)], "doi string"))
    assert _bag(kept) == Counter([("a", None), ("b", day), ("b", day), (None, None)])
    assert _bag(without_known_errors(manual, spark.createDataFrame([], "doi string"))) == Counter(r for r in rows if r != (None, day))


def test_recovered_results_follow_any_number(spark):
    verified = spark.createDataFrame([
        ("N1", "N2", "d1"), ("N1", "N3", "d2"), ("N1", "N3", "d2"), ("N9", None, "d3"), (None, "N8", "d4"), (None, "N3", "d5"),
        ("2020-000001-01", "EUCTR2020-000001-01-DE", None), ("N1", None, "known"), (None, None, "d6")], "trn_1 string, trn_2 string, doi string")
    verified = verified.select("*", F.lit(None).cast("string").alias("pmid"), F.lit("other").alias("pub_type"),
                               F.lit("2020-07").alias("date_publication"), F.lit(None).cast("date").alias("date_completion"))
    manual = spark.createDataFrame([("known", None), (None, None)], "doi string, pmid string")
    numbers = spark.createDataFrame([("N1", "t1"), ("N2", "t1"), ("N3", "t3"), ("EUCTR2020-000001-01", "t4")], "trn string, id string")
    got = recovered_verified(verified, manual, numbers)
    assert _bag(got.select("id", "trn", "doi")) == Counter({
        ("t1", "N1", "d1"): 1, ("t1", "N1", "d2"): 2, ("t3", "N3", "d2"): 2, (None, "N9", "d3"): 1, (None, "N8", "d4"): 1,
        ("t3", "N3", "d5"): 1, ("t4", "2020-000001-01", None): 1})
    assert {r["date_publication"] for r in got.collect()} == {dt.date(2020, 7, 1)}


def test_papers_that_share_nothing_take_no_part_in_the_search_for_chains(spark, monkeypatch):
    from pubtrace.operators import graph

    stored, store = [], graph.materialize

    def counted(df, *args, **kwargs):
        stored.append(store(df, *args, **kwargs))
        return stored[-1]

    monkeypatch.setattr(graph, "materialize", counted)
    rows = [("T1", f"10.1/{n}", f"7{n}", None) for n in range(200)] + [("T2", "10.1/0", None, None)]
    got = catalogue(spark.createDataFrame(rows, MANUAL), spark.createDataFrame([], VERIFIED))
    assert got.count() == 200 and got.where("n_records = 2 AND n_trns = 2").count() == 1
    assert max(df.count() for df in stored) == 2
