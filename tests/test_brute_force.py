"""Operators against plain-Python versions on random inputs (ties, NULL keys and a hot key)."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pubtrace.operators.sequence import number_rows
from pubtrace.operators.survival import kaplan_meier, risk_table

SETTINGS = settings(max_examples=8, deadline=None)


def _km_python(subjects):
    times = sorted({t for t, _ in subjects})
    surv, out = 1.0, {}
    for t in times:
        n = sum(1 for u, _ in subjects if u >= t)
        d = sum(1 for u, e in subjects if u == t and e)
        surv *= 1 - d / n
        out[t] = (n, d, surv)
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.booleans()), min_size=1, max_size=60))
def test_kaplan_meier_matches_python(spark, subjects):
    df = spark.createDataFrame(subjects, "time int, event boolean")
    got = {r["time"]: (r["n_risk"], r["n_event"], r["surv"]) for r in kaplan_meier(df).collect()}
    want = _km_python(subjects)
    assert set(got) == set(want)
    for t, (n, d, s) in want.items():
        assert got[t][:2] == (n, d) and math.isclose(got[t][2], s, abs_tol=1e-9)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 100), st.booleans()), min_size=1, max_size=60), st.integers(1, 40))
def test_risk_table_matches_python(spark, subjects, step):
    df = spark.createDataFrame(subjects, "time int, event boolean")
    got = {r["mark"]: (r["n_risk"], r["cum_events"], r["cum_censored"]) for r in risk_table(df, step=step).collect()}
    top = max(t for t, _ in subjects)
    want = {m: (sum(1 for t, _ in subjects if t >= m), sum(1 for t, e in subjects if t <= m and e),
                sum(1 for t, e in subjects if t <= m and not e)) for m in range(0, top + 1, step)}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-5, 5)),
                min_size=1, max_size=80), st.integers(1, 6))
def test_number_rows_matches_python(spark, rows, slices):
    keyed = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "g string, v int, i int")
    got = {r["i"]: r["rn"] for r in number_rows(df, ["v", "i"], ["g"], name="rn", slices=slices).collect()}
    want = {}
    for g in {k[0] for k in keyed}:
        members = sorted((v, i) for gg, v, i in keyed if gg == g)
        want.update({i: n + 1 for n, (_, i) in enumerate(members)})
    assert got == want


def test_number_rows_global_matches_python(spark):
    rng = random.Random(3)
    values = [rng.randint(-1000, 1000) for _ in range(500)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i int")
    got = {r["i"]: r["rn"] for r in number_rows(df, ["v", "i"], name="rn").collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert got == {i: n + 1 for n, i in enumerate(order)}


def test_risk_table_keeps_null_stratum(spark):
    df = spark.createDataFrame([(None, 3, True), (None, 40, False), ("x", 5, True)], "s string, time int, event boolean")
    got = {(r["s"], r["mark"]) for r in risk_table(df, ["s"], step=30).collect()}
    assert got == {(None, 0), (None, 30), ("x", 0)}
