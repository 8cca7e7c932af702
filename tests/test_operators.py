"""Operators on small hand-built rows, including NULLs, ties and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from pubtrace.functions.identifiers import canonical_registration, registry_of, trial_join_key
from pubtrace.functions.logic import if_else, in_list
from pubtrace.functions.values import complete_partial_date, join_values, parse_decimal, percent_label, snake_case
from pubtrace.operators.categories import level_ranks, lump_rare
from pubtrace.operators.funnel import screening_funnel
from pubtrace.operators.graph import connected_components
from pubtrace.operators.relational import anti_join_null_equal, first_per_key, update_rows
from pubtrace.operators.sequence import number_rows, prefixed_ids
from pubtrace.operators.summaries import exclusive_regions, quartiles
from pubtrace.operators.survival import kaplan_meier, median_time, risk_table


def test_kaplan_meier_known_answer(spark):
    # Events at 1, 2 and 4; censorings at 2 and 3.
    subjects = spark.createDataFrame([(1, True), (2, True), (2, False), (3, False), (4, True)], "time int, event boolean")
    rows = {r["time"]: r for r in kaplan_meier(subjects).collect()}
    assert [rows[t]["n_risk"] for t in (1, 2, 3, 4)] == [5, 4, 2, 1]
    assert [round(rows[t]["surv"], 6) for t in (1, 2, 3, 4)] == [0.8, 0.6, 0.6, 0.0]
    assert rows[4]["lower"] is None and rows[4]["upper"] is None and rows[4]["std_err"] is None
    assert rows[1]["upper"] <= 1.0 and rows[1]["lower"] < rows[1]["surv"]
    assert median_time(kaplan_meier(subjects)).first()["median_time"] == 4


def test_kaplan_meier_all_censored_never_reaches_median(spark):
    subjects = spark.createDataFrame([(5, False), (7, False)], "time int, event boolean")
    curve = kaplan_meier(subjects).collect()
    assert all(r["surv"] == 1.0 for r in curve)
    assert median_time(kaplan_meier(subjects)).first()["median_time"] is None


def test_risk_table_law(spark):
    times = [(t, t % 3 == 0) for t in [0, 5, 30, 31, 59, 60, 61, 90, 95]]
    subjects = spark.createDataFrame(times, "time int, event boolean")
    table = {r["mark"]: r for r in risk_table(subjects, step=30).collect()}
    assert sorted(table) == [0, 30, 60, 90]
    for mark, r in table.items():
        at_mark = sum(1 for t, _ in times if t == mark)
        assert r["n_risk"] + r["cum_events"] + r["cum_censored"] == len(times) + at_mark
        assert r["n_risk"] == sum(1 for t, _ in times if t >= mark)


def test_number_rows_is_gapless_and_partition_independent(spark):
    df = spark.createDataFrame([(k % 3 if k % 5 else 0, k) for k in range(200)], "g int, v int")
    a = {(r["g"], r["v"]): r["rn"] for r in number_rows(df, ["v"], ["g"], name="rn", slices=7).collect()}
    b = {(r["g"], r["v"]): r["rn"] for r in number_rows(df.repartition(3), ["v"], ["g"], name="rn", slices=2).collect()}
    assert a == b
    for g in (0, 1, 2):
        vals = sorted((v, rn) for (gg, v), rn in a.items() if gg == g)
        assert [rn for _, rn in vals] == list(range(1, len(vals) + 1))


def test_prefixed_ids_grow_past_five_digits(spark):
    ids = prefixed_ids(spark.range(0, 100_002).withColumnRenamed("id", "index"), "index", "tri")
    got = {r["index"]: r["id"] for r in ids.where("index IN (0, 99998, 100001)").collect()}
    assert got == {0: "tri00001", 99998: "tri99999", 100001: "tri100002"}


def test_screening_funnel_counts_unknowns_and_survivors(spark):
    df = spark.createDataFrame([(True, True), (True, None), (False, True), (None, False), (True, False)],
                               "a boolean, b boolean")
    counts, survivors = screening_funnel(df, [("a", F.col("a")), ("b", F.col("b"))], total_name="all")
    got = {(r["name"], r["value"]): r["n"] for r in counts.collect()}
    assert got == {("all", True): 5, ("a", True): 3, ("a", False): 1, ("a", None): 1,
                   ("b", True): 1, ("b", None): 1, ("b", False): 1}
    assert survivors.count() == 1


def test_identifier_rules(spark):
    rows = [("EUCTR2020-001234-56-DE",), ("EUCTR2020-001234-56",), ("2020-001234-56-GB",), ("NCT01234567",),
            ("JPRN-UMIN000012345",), ("RBR-8z3b4c",), ("NL1234",), ("CTRI/2020/04/024567",), ("IRCT20200101046N2",),
            ("nct01234567",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", trial_join_key(F.col("t")).alias("key"), canonical_registration(F.col("t")).alias("canon"),
        registry_of(F.col("t")).alias("registry"))
    got = {r["t"]: r for r in df.collect()}
    assert got["EUCTR2020-001234-56-DE"]["key"] == "2020-001234-56"
    assert got["EUCTR2020-001234-56"]["key"] == "2020-001234-56"
    assert got["EUCTR2020-001234-56-DE"]["canon"] == "EUCTR2020-001234-56"
    assert got["2020-001234-56-GB"]["canon"] == "EUCTR2020-001234-56-GB"
    assert got["2020-001234-56-GB"]["registry"] == "EudraCT"
    assert got["NCT01234567"]["registry"] == "ClinicalTrials.gov"
    assert got["JPRN-UMIN000012345"]["registry"] == "UMIN-CTR"
    assert got["RBR-8z3b4c"]["registry"] == "ReBec"
    assert got["NL1234"]["registry"] == "NTR"
    assert got["CTRI/2020/04/024567"]["registry"] == "CTRI"
    assert got["IRCT20200101046N2"]["registry"] == "IRCT"
    assert got["nct01234567"]["registry"] is None
    assert got[None]["registry"] is None and got[None]["key"] is None


def test_value_helpers(spark):
    df = spark.createDataFrame([(" 120 ", "2020-07", "Start Date", 1, 8), ("80.0", "2020-02-30", "__Was it (Y/N)?", 3, 24),
                                ("120 participants", "2019-05", "***", 0, 0)],
                               "e string, d string, h string, num int, den int")
    out = df.select(parse_decimal(F.col("e")).alias("e"), complete_partial_date(F.col("d")).alias("d"),
                    snake_case(F.col("h")).alias("h"), percent_label(F.col("num"), F.col("den")).alias("p")).collect()
    assert [r["e"] for r in out] == [120.0, 80.0, None]
    assert [r["d"] for r in out] == [dt.date(2020, 7, 1), None, None]
    assert [r["h"] for r in out] == ["start_date", "was_it_y_n", "x"]
    assert out[0]["p"] == "12.5% (1/8)" and out[1]["p"] == "12.5% (3/24)"


def test_join_values(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["a"],), ([],)], "v array<string>")
    assert [r[0] for r in df.select(join_values(F.col("v"))).collect()] == ["a, b and c", "a and b", "a", ""]


def test_three_valued_helpers(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "c boolean")
    out = df.select(if_else(F.col("c"), F.lit("y"), F.lit("n"), F.lit("?")).alias("x"),
                    in_list(F.when(F.col("c"), F.lit("a")), ["a"]).alias("m")).collect()
    assert [r["x"] for r in out] == ["y", "n", "?"]
    assert [r["m"] for r in out] == [True, False, False]


def test_first_per_key_and_null_equal_anti_join(spark):
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), ("j", 5, "only")], "k string, o int, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"k": "early", "j": "only"}
    left = spark.createDataFrame([("a",), (None,), ("b",)], "doi string")
    right = spark.createDataFrame([("a",), (None,)], "doi string")
    assert [r["doi"] for r in anti_join_null_equal(left, right, "doi").collect()] == ["b"]


def test_update_rows_checks_keys(spark):
    base = spark.createDataFrame([("t1", 1), ("t2", 2)], "id string, v int")
    updated = update_rows(base, spark.createDataFrame([("t2", 20)], "id string, v int"), "id", ["v"], marker="hit")
    assert sorted((r["id"], r["v"], r["hit"]) for r in updated.collect()) == [("t1", 1, False), ("t2", 20, True)]
    import pytest
    with pytest.raises(ValueError):
        update_rows(base, spark.createDataFrame([("t2", 1), ("t2", 2)], "id string, v int"), "id", ["v"])
    with pytest.raises(ValueError):
        update_rows(base, spark.createDataFrame([("t9", 1)], "id string, v int"), "id", ["v"])


def test_lumping_and_level_order(spark):
    rows = [("a",)] * 6 + [("b",)] * 6 + [("c",)] * 7 + [("Multinational",)] * 9 + [("rare",)] * 2 + [(None,)]
    df = spark.createDataFrame(rows, "g string")
    lumped = lump_rare(df, "g", 5, "Other")
    ranks = {r["g"]: r["level_rank"] for r in level_ranks(lumped, "g", pin_last=["Multinational", "Other"]).collect()}
    assert ranks == {"c": 1, "a": 2, "b": 3, "Multinational": 4, "Other": 5}
    assert lumped.where(F.col("g").isNull()).count() == 1


def test_exclusive_regions_include_empty_ones(spark):
    m = spark.createDataFrame([("t1", "A"), ("t1", "B"), ("t2", "A"), ("t3", "C")], "id string, label string")
    rows = exclusive_regions(m, "id", "label", ["A", "B", "C"], ["a", "b", "c"], spark).collect()
    assert len(rows) == 7 and sum(r["n"] for r in rows) == 3
    got = {(r["a"], r["b"], r["c"]): r["n"] for r in rows}
    assert got[(True, True, False)] == 1 and got[(True, False, False)] == 1 and got[(False, False, True)] == 1


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 19.0, 30.0, 55.0)], "v double").withColumn("g", F.lit("x"))
    r = quartiles(df, ["g"], "v").first()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (4, 14.25, 24.5, 36.25)


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame([("t3", "n1"), ("t2", "n1"), ("t2", "n2"), ("t1", "n2"), ("t9", "n9"), ("t8", "n9"),
                                   ("t7", "n7")], "id string, trn string")
    got = {r["id"]: r["component"] for r in connected_components(edges, "id", "trn").collect()}
    assert got["t3"] == got["t2"] == got["t1"] == "t1"
    assert got["t9"] == got["t8"] == "t8" and got["t7"] == "t7"


def test_connected_components_of_long_chains_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr("pubtrace.operators.graph.HOT_ROWS", 50)
    chain = [(n, f"c{n // 2}") for n in range(100, 301)] + [(n + 1, f"d{n // 2}") for n in range(100, 300, 2)] + [(n + 1, f"d{n // 2 + 1}") for n in range(100, 300)]
    group = [(n, "hot") for n in range(1000, 1400)] * 2
    edges = spark.createDataFrame(chain + group + [(5, "alone"), (None, "c50"), (6, None)], "id long, trn string")
    expected = {n: 100 for n, _ in chain} | {n: 1000 for n, _ in group}
    assert {r["id"]: r["component"] for r in connected_components(edges, "id", "trn", alone=False).collect()} == expected
    assert {r["id"]: r["component"] for r in connected_components(edges, "id", "trn").collect()} == expected | {5: 5}


def test_connected_components_shuffle_rows_in_proportion_to_the_links(spark, monkeypatch):
    # Keys that link nothing take no part in any round, and each round has fewer links than the one before.
    from pubtrace.operators import graph

    sizes = []

    def counted(df, name, columnar=True):
        stored = df.localCheckpoint()
        sizes.append((name, stored.count()))
        return stored

    monkeypatch.setattr(graph, "materialize", counted)
    edges = spark.range(3000).selectExpr("id", "explode(array(concat('own', id), concat('pair', id div 2), concat('next', (id + 1) div 2))) AS trn").where("id < 400 OR trn LIKE 'own%'")
    assert connected_components(edges, "id", "trn", alone=False).where("component = 0").count() == 400
    links = [n for name, n in sizes if name == "links"]
    assert links[0] == 399 and links[-1] == 0 and sum(links) < 4 * 399
    assert max(n for _, n in sizes) <= 400


def test_number_rows_window_and_sliced_paths_agree(spark):
    # One hot group holding most rows, plus small groups.
    df = spark.createDataFrame([("hot" if k % 4 else f"g{k % 7}", k) for k in range(300)], "g string, v int")
    window = {(r["g"], r["v"]): r["rn"] for r in number_rows(df, ["v"], ["g"], name="rn").collect()}
    sliced = {(r["g"], r["v"]): r["rn"] for r in number_rows(df, ["v"], ["g"], name="rn", slices=5).collect()}
    assert window == sliced


def test_salted_join_matches_plain_join(spark):
    from pubtrace.operators.skew import hot_keys, salted_join

    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B"), (None, "N")], "k2 string, label string")
    hot = hot_keys(big, "k", share=0.5)
    assert hot == ["hot"]
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = sorted(map(tuple, big.join(small, big["k"] == small["k2"], how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(big, small, "k", "k2", how, hot, salts=8).collect()), key=str)
        assert plain == salted, how


def test_shuffle_partitions_follow_input_size(spark, data_root):
    from pubtrace.session import size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        small = size_shuffle_partitions(spark, [f"{data_root}/sf0.001/manual_results.parquet"])
        large = size_shuffle_partitions(spark, [f"{data_root}/sf0.1/manual_results.parquet"], target_bytes=1024 * 1024)
        assert small == spark.sparkContext.defaultParallelism
        assert large > small
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
