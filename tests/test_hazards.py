"""Proportional-hazards regression against a plain-Python likelihood on small random tables with ties."""

import math
import random

import pytest

from pubtrace.operators.hazards import proportional_hazards

SCHEMA = "time int, event boolean, a double, b double"


def _log_likelihood(rows, coef):
    """Efron's log partial likelihood, subject by subject."""
    total = 0.0
    for t in {r[0] for r in rows if r[1]}:
        score = [(r, math.exp(coef[0] * r[2] + coef[1] * r[3])) for r in rows if r[0] >= t]
        tied = [(r, w) for r, w in score if r[0] == t and r[1]]
        at_risk, events = sum(w for _, w in score), sum(w for _, w in tied)
        for i, (_, w) in enumerate(tied):
            total += math.log(w) - math.log(at_risk - i / len(tied) * events)
    return total


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_estimates_maximize_the_likelihood(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(12), rng.random() < 0.6, float(rng.randrange(2)), 100 + rng.gauss(0, 5)) for _ in range(60)]
    fit = proportional_hazards(spark.createDataFrame(rows + [(None, True, 1.0, 1.0), (3, True, None, 1.0)], SCHEMA), ["a", "b"]).collect()
    coef = [r["coef"] for r in fit]
    assert fit[0]["n_subjects"] == 60 and fit[0]["n_events"] == sum(r[1] for r in rows)

    # Differences of the plain likelihood: no slope at the estimates, and a curvature that gives the errors.
    h = 1e-4

    def at(i=0, j=0):
        return _log_likelihood(rows, [coef[0] + i * h, coef[1] + j * h])

    assert abs(at(1) - at(-1)) / (2 * h) < 1e-4 and abs(at(0, 1) - at(0, -1)) / (2 * h) < 1e-3
    aa, bb = (2 * at() - at(1) - at(-1)) / h**2, (2 * at() - at(0, 1) - at(0, -1)) / h**2
    ab = -(at(1, 1) - at(1, -1) - at(-1, 1) + at(-1, -1)) / (4 * h**2)
    assert math.isclose(fit[0]["std_err"], math.sqrt(bb / (aa * bb - ab**2)), rel_tol=1e-3)
    assert math.isclose(fit[1]["std_err"], math.sqrt(aa / (aa * bb - ab**2)), rel_tol=1e-3)
    for r in fit:
        assert math.isclose(r["hazard_ratio"], math.exp(r["coef"])) and r["lower"] < r["hazard_ratio"] < r["upper"]
    rng.shuffle(rows)
    again = proportional_hazards(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).collect()
    assert all(math.isclose(r["coef"], s["coef"], rel_tol=1e-7) for r, s in zip(fit, again, strict=True))


@pytest.mark.parametrize("rows", [
    [],
    [(t, False, float(t % 2), float(t)) for t in range(8)],  # no events
    [(t, True, 1.0, float(t * t % 7)) for t in range(8)],  # a constant term
    [(t, True, float(t % 3), 2.0 * (t % 3) + 1) for t in range(9)],  # terms that determine each other
    [(t, t < 5, float(t < 5), float(t * t % 7)) for t in range(10)],  # all events have the term, and come first
    [(3, True, 1.0, 2.0)],
], ids=["empty", "no events", "constant", "collinear", "separated", "one subject"])
def test_no_estimates_without_a_single_finite_maximum(spark, rows):
    fit = proportional_hazards(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).collect()
    assert [r["term"] for r in fit] == ["a", "b"]
    for r in fit:
        assert [r[c] for c in ("coef", "hazard_ratio", "std_err", "lower", "upper")] == [None] * 5
        assert (r["n_subjects"], r["n_events"]) == (len(rows), sum(x[1] for x in rows))
