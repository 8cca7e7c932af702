"""Host reputations on labels made up for the test: the posterior's bound, and how few labels move it."""

import numpy as np
from pyspark.sql import functions as F

from pubtrace.llm.host_reputation import beta_quantile, host_reputations, judge_urls


def test_quantile_matches_numeric_integration(spark):
    shapes = [(0.6, 0.9), (1.0, 1.0), (2.5, 7.0), (40.0, 3.0), (3000.0, 5000.0), (0.5, 80.0)]
    got = spark.createDataFrame(shapes, "a double, b double").select("a", "b", beta_quantile(F.col("a"), F.col("b"), 0.05).alias("q")).collect()
    t = np.linspace(-60, 60, 2_000_001)
    for a, b, q in got:
        log = -a * np.log1p(np.exp(-t)) - b * np.log1p(np.exp(t))
        mass = np.cumsum(np.exp(log - log.max()))
        exact = 1 / (1 + np.exp(-t[np.searchsorted(mass, 0.05 * mass[-1])]))
        assert abs(q - exact) < 0.002 + 0.01 * exact, (a, b, q, exact)


def test_few_labels_do_not_block(spark):
    # 600 hosts of one domain each with three labelled pages, a quarter of them bad at random, and one bad host with many.
    rng = np.random.default_rng(1)
    pages = [(h * 3 + k, f"http://h{h}.d{h}.com/{k}") for h in range(600) for k in range(3)] + [(9000 + k, "http://www.worst.com/") for k in range(60)]
    bad = [(i, int(rng.random() < 0.25) if i < 9000 else 1) for i, _ in pages]
    table = spark.createDataFrame(pages, "page_id long, url string")
    outcomes = spark.createDataFrame(bad, "page_id long, bad long")
    verdicts = {(r["host"], r["verdict"], round(r["bad_rate_low"], 2)) for r in judge_urls(table, outcomes, rules=[("allow", "none.example/")]).collect()}
    assert {h for h, v, _ in verdicts if v == "block"} == {"www.worst.com"}
    two_of_three = {sum(b for i, b in bad[h * 3:h * 3 + 3]): h for h in range(600)}[2]
    low = next(x for h, _, x in verdicts if h == f"h{two_of_three}.d{two_of_three}.com")
    assert low < 0.4


def test_neighbours_inform_a_host_without_labels(spark):
    pages = [(i, f"h{i % 40}.{'bad' if i % 2 else 'good'}.org") for i in range(1200)] + [(5000, "new.bad.org"), (5001, "new.good.org")]
    outcomes = spark.createDataFrame([(i, i % 2) for i in range(1200)] + [(3, None)], "page_id long, bad long")
    rates = {r["host"]: r for r in host_reputations(spark.createDataFrame(pages, "page_id long, host string"), outcomes).collect()}
    assert rates["new.bad.org"]["bad_rate"] > 0.9 > 0.1 > rates["new.good.org"]["bad_rate"]
    assert all(0 <= r["bad_rate_low"] <= r["bad_rate"] <= 1 for r in rates.values())
