"""Jobs without reference SQL: laws, tolerances of approximate answers, round trips and resumption."""

import datetime as dt

from pyspark.sql import functions as F

from pubtrace import queries as Q
from pubtrace.config import DEFAULT_CONFIG
from pubtrace.plans import build, survey
from pubtrace.plans.study import Study
from pubtrace.sources.csv import read_csv, write_csv
from pubtrace.sources.tables import SEARCH_RESPONSES, StudyInputs
from pubtrace.streaming import jobs as streams


def _bag(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def _dir(data_root, folder="sf0.01"):
    return f"{data_root}/{folder}"


def test_screening_counts_laws(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = _dir(data_root, folder)
        counts = Q.screening_counts(spark, d).collect()
        total = [r["n"] for r in counts if r["name"] == "ictrp_all"][0]
        assert total == Q.trial_surrogate_ids(spark, d).count()
        previous = total
        for name in ("is_reg_2020", "is_intervention", "is_not_withdrawn", "is_rcd_cutoff_1",
                     "is_clinical_trial_manual", "is_covid_manual", "is_not_withdrawn_manual", "is_not_dupe"):
            rows = [r for r in counts if r["name"] == name]
            assert sum(r["n"] for r in rows) == previous
            previous = sum(r["n"] for r in rows if r["value"] is True)
        assert previous == Q.screen_cohort(spark, d).count()


def test_rates_add_up_over_months(spark, data_root):
    d = _dir(data_root)
    months = Q.reporting_rate_by_registration_month(spark, d).collect()
    rate = Q.reporting_rate(spark, d).first()
    assert sum(r["n_trials"] for r in months) == rate["n_cohort"]
    assert sum(r["n_trials_w_results"] for r in months) == rate["n_trials_w_results"]


def test_route_overlaps_add_up(spark, data_root):
    d = _dir(data_root)
    n_ids = Q.included_results(spark, d).select("id").distinct().count()
    assert sum(r["n_trials"] for r in Q.publication_route_combinations(spark, d).collect()) == n_ids
    venn = Q.publication_route_venn(spark, d).collect()
    assert len(venn) == 7
    union = Q.publication_route_sets(spark, d).where(F.col("pub_type").isNotNull()).select("id").distinct().count()
    assert sum(r["n"] for r in venn) == union


def test_kaplan_meier_never_rises_and_dedup_numbers_unique(spark, data_root):
    d = _dir(data_root, "odd")
    curve = Q.kaplan_meier_curves(spark, d).collect()
    for route in {r["route"] for r in curve}:
        surv = [r["surv"] for r in sorted((r for r in curve if r["route"] == route), key=lambda r: r["time"])]
        assert all(b <= a + 1e-12 for a, b in zip(surv, surv[1:]))
    regs = Q.deduplicated_registrations(spark, d)
    assert regs.count() == regs.select("trn").distinct().count()


def test_approximate_answers_within_allowance(spark, data_root):
    d = _dir(data_root)
    s = Study.load(spark, d)
    newest = s.latest_manual
    n = newest.count()
    exact = {r["trialid"]: r["c"] for r in newest.groupBy("trialid").agg(F.count(F.lit(1)).alias("c")).collect()}
    hitters = {r["trialid"]: r["est_rows"] for r in Q.approx_heavy_hitter_trials(spark, d).collect()}
    assert all(k in hitters for k, c in exact.items() if c >= 0.01 * n)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in hitters.items())
    distinct = {r["pub_type"]: r["c"] for r in newest.groupBy("pub_type").agg(F.count_distinct("doi").alias("c")).collect()}
    for r in Q.approx_distinct_publications(spark, d).collect():
        assert abs(r["approx_distinct_dois"] - distinct[r["pub_type"]]) <= 0.05 * distinct[r["pub_type"]]
    events = Q.time_to_publication(spark, d)
    for r in Q.approx_delay_quantiles(spark, d).collect():
        col = f"time_publication_{r['route']}"
        times = sorted(x[col] for x in events.where(F.col(f"publication_{r['route']}") & F.col(col).isNotNull())
                       .select(col).collect())
        ranks = [i + 1 for i, t in enumerate(times) if t == r["value"]]
        assert len(times) == r["n"]
        assert any(abs(k - r["p"] * r["n"]) <= max(1, 0.01 * r["n"]) for k in ranks)


def test_csv_round_trip_keeps_nulls_quotes_and_line_breaks(spark, scratch):
    # Made-up comments with commas, doubled quotes and line breaks.
    rows = [("t1", 'said "yes", then left', True, dt.date(2020, 8, 15)), ("t2", "two\nlines", False, None),
            ("t3", None, None, dt.date(2021, 1, 1)), ("t4", "", True, None)]
    df = spark.createDataFrame(rows, "id string, comments string, flag boolean, d date")
    write_csv(df, f"{scratch}/t")
    back = read_csv(spark, f"{scratch}/t", df.schema)
    assert _bag(back) == _bag(df)
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/t/*.csv"))
    assert "TRUE" in text and "FALSE" in text and "NA" in text and '""yes""' in text


def test_build_resumes_after_a_stop(spark, data_root, scratch):
    inputs = StudyInputs.from_dir(spark, _dir(data_root, "sf0.001"))
    partial = build.build_database(spark, inputs, f"{scratch}/b", DEFAULT_CONFIG, stop_after="results")
    assert [r["stage"] for r in partial.collect()] == ["trials", "registrations", "results"]
    finished = {r["stage"]: r["n_rows"] for r in build.build_database(spark, inputs, f"{scratch}/b").collect()}
    fresh = {r["stage"]: r["n_rows"] for r in build.build_database(spark, inputs, f"{scratch}/c").collect()}
    assert finished == fresh and list(finished) == list(build.STAGES)
    s = Study(inputs)
    assert finished["deduped_results"] == s.deduplicated_results.count()
    assert finished["deduped_registrations"] == s.deduplicated_registrations.count()


def test_streams_match_batch_and_resume(spark, data_root, scratch):
    d = _dir(data_root, "sf0.001")
    s = Study.load(spark, d)
    rows = streams.stream_source(spark, f"{d}/manual_results.parquet", s.inputs.manual_results.schema)
    first = streams.run_to_keyed_table(streams.results_intake(rows, s.trial_keys), f"{scratch}/r",
                                       ["source_file", "id", "trn", "pub_type"])
    batch = streams.results_intake(s.inputs.manual_results, s.trial_keys)
    assert _bag(first) == _bag(batch)
    rows = streams.stream_source(spark, f"{d}/manual_results.parquet", s.inputs.manual_results.schema)
    again = streams.run_to_keyed_table(streams.results_intake(rows, s.trial_keys), f"{scratch}/r",
                                       ["source_file", "id", "trn", "pub_type"])
    assert _bag(again) == _bag(batch)
    scrapes = Q.registry_scrape_upsert_stream(spark, d)
    assert scrapes.count() == s.inputs.registry_scrapes.select("trial_id").distinct().count()


def _survey(spark, rows):
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


HEADER = ("Start Date", "End Date", "Response Type", "Progress", "Duration (in seconds)", "Finished",
          "Recorded Date", "Response ID", "Searcher", "Searcher", "Were results found?")
TAGS = tuple('{"ImportId":"x%d"}' % i for i in range(11))


def test_survey_jobs_on_made_up_responses(spark):
    # Made-up survey export: header row, import tags, then responses.
    rows = [HEADER, TAGS,
            ("2020-07-01 10:00:00", "2020-07-01 10:10:00", "IP Address", "100", "600", "True", "2020-07-01 10:10:01",
             "R_1", "a", " NCT00000001 ", "Yes"),
            ("2020-06-30 09:00:00", "2020-07-02 09:00:00", "Survey Preview", "100", "60", " true ", "2020-07-02 09:00:01",
             "R_2", "a", "NCT00000002", "No"),
            ("2020-06-01 00:00:00", "2020-08-01 00:00:00", "IP Address", "50", "9", "False", "2020-08-01 00:00:01",
             "R_3", "", "NCT00000003", "")]
    export = _survey(spark, rows)
    period = survey.search_period(export).first()
    assert period["n_responses"] == 2
    assert period["search_start"] == dt.datetime(2020, 6, 30, 9) and period["search_end"] == dt.datetime(2020, 7, 2, 9)
    types = {r["column_name"]: r["inferred_type"] for r in survey.column_types(export).collect()}
    assert types["start_date"] == "timestamp" and types["progress"] == "double" and types["finished"] == "string"
    assert types["results_found"] == "string" and types["duration_in_seconds"] == "double"
    names = [r["clean_name"] for r in survey.clean_headers(export).orderBy("position").collect()]
    assert names[:2] == ["start_date", "end_date"] and names[8:10] == ["searcher", "searcher_2"]
    work = {r["searcher"]: r for r in survey.searcher_workload(export).collect()}
    assert work["a"]["n_responses"] == 2 and work["a"]["n_finished"] == 1 and work["a"]["p_found"] == 1.0
    assert work[""]["median_duration"] is None
    empty = survey.search_period(_survey(spark, [HEADER, TAGS])).first()
    assert empty["n_responses"] == 0 and empty["search_start"] is None


def test_survey_export_csv_reads_like_the_table(spark, scratch):
    from pubtrace.sources.csv import read_survey_export

    # Made-up export: keys, display header, import tags, then two responses.
    text = "\n".join([
        "StartDate,EndDate,Status,Progress,Duration (in seconds),Finished,RecordedDate,ResponseId,Searcher,Trn,Found",
        "Start Date,End Date,Response Type,Progress,Duration (in seconds),Finished,Recorded Date,Response ID,"
        "Searcher,Trial registration number,Were results found?",
        ",".join('"{""ImportId"":""q%d""}"' % i for i in range(11)),
        '2020-07-01 10:00:00,2020-07-01 10:10:00,IP Address,100,600,True,2020-07-01 10:10:01,R_1,a,NCT00000001,Yes',
        '2020-07-02 10:00:00,2020-07-02 10:20:00,IP Address,100,1200,True,2020-07-02 10:20:01,R_2,b,"NCT0000,2",No',
    ]) + "\n"
    path = f"{scratch}/export.csv"
    with open(path, "w") as fh:
        fh.write(text)
    export = read_survey_export(spark, path, names=list(SEARCH_RESPONSES.names))
    period = survey.search_period(export).first()
    assert period["n_responses"] == 2
    assert period["search_end"] == dt.datetime(2020, 7, 2, 10, 20)
    assert survey.clean_headers(export).where("position = 10").first()["clean_name"] == "trial_registration_number"


def test_stream_resume_reads_only_new_files(spark, data_root, scratch):
    import shutil

    d = _dir(data_root, "sf0.001")
    s = Study.load(spark, d)
    landing = f"{scratch}/landing"
    __import__("os").makedirs(landing)
    shutil.copy(f"{d}/manual_results.parquet", f"{landing}/part-1.parquet")
    keys = ["source_file", "id", "trn", "pub_type"]

    def run():
        rows = streams.stream_source(spark, landing, s.inputs.manual_results.schema)
        return streams.run_to_keyed_table(streams.results_intake(rows, s.trial_keys), f"{scratch}/t", keys)

    once = {tuple(r[k] for k in keys): r["n"] for r in run().collect()}
    shutil.copy(f"{d}/manual_results.parquet", f"{landing}/part-2.parquet")
    twice = {tuple(r[k] for k in keys): r["n"] for r in run().collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    again = {tuple(r[k] for k in keys): r["n"] for r in run().collect()}
    assert again == twice


def test_transitive_clusters_match_union_find(spark, data_root):
    d = _dir(data_root, "odd")
    regs = [(r["id"], r["trn"]) for r in Q.build_registrations(spark, d).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for i, trn in regs:
        holders.setdefault(trn, []).append(i)
    for ids in holders.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for i in {i for ids in holders.values() if len(ids) > 1 for i in ids}:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(ms), len(ms)) for ms in members.values() if len(ms) >= 2 for i in ms}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in Q.duplicate_clusters_transitive(spark, d).collect()}
    assert got == want
    rows = Q.duplicate_clusters_transitive(spark, d).collect()
    primaries = {}
    for r in rows:
        primaries.setdefault(r["cluster_id"], set()).add(r["primary_id"])
        assert r["is_primary"] == (r["id"] == r["primary_id"])
    assert all(len(p) == 1 for p in primaries.values())


def test_wide_export_laws(spark, data_root):
    d = _dir(data_root)
    wide = Q.trials_with_results_wide(spark, d)
    linked = Q.deduplicated_results(spark, d).where(F.col("id").isNotNull())
    assert wide.count() == wide.select("id").distinct().count() == linked.select("id").distinct().count()
    assert wide.agg(F.sum("n_results")).first()[0] == linked.count()
    trn_cols = [c for c in wide.columns if c.startswith("trn_")]
    n_regs = wide.select(sum(F.col(c).isNotNull().cast("int") for c in trn_cols).alias("k")).agg(F.sum("k")).first()[0]
    regs = Q.deduplicated_registrations(spark, d).join(wide.select("id"), "id", "left_semi").count()
    assert n_regs == regs


def test_screening_model_learns_a_real_signal(spark):
    import random

    from pubtrace.plans import model

    # Made-up trials: manual verdicts depend on study type and registration date, with noise.
    rng = random.Random(11)
    rows = []
    for i in range(1200):
        study_type = rng.choice(["Interventional", "Observational", "Prevention"])
        day = rng.randint(0, 180)
        p = 0.85 if study_type != "Observational" and day > 60 else 0.15
        judged = i < 900
        include = rng.random() < p
        rows.append((f"t{i:05d}", f"NCT{i:08d}", study_type, "ClinicalTrials.gov", "Phase 2", "Recruiting", None,
                     str(rng.randint(10, 500)), dt.date(2020, 1, 1) + dt.timedelta(days=day), "A made-up title",
                     "France", "None", True, True, True, False, None, False, None,
                     include if judged else None, True if judged else None, False if judged else None))
    schema = ("id string, trialid string, study_type string, source_register string, phase string, "
              "recruitment_status string, trial_status string, target_enrollment string, date_registration date, "
              "public_title string, countries string, cross_registrations string, is_intervention boolean, "
              "is_reg_2020 boolean, is_not_withdrawn boolean, is_rcd_cutoff_1 boolean, registry_scraped boolean, "
              "retrospective_registration boolean, has_auto_reg_results_cutoff_1 boolean, clinical_trial boolean, "
              "covid boolean, withdrawn boolean")
    trials = spark.createDataFrame(rows, schema)
    feats = model.features(trials).where(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.7, 0.3], seed=5)
    scored = model.fit(train).transform(test)
    accuracy = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    share = test.select(F.avg("label")).first()[0]
    assert accuracy > max(share, 1 - share) + 0.1
    queue = model.screening_queue(trials).orderBy("queue_rank").collect()
    assert [r["queue_rank"] for r in queue] == list(range(1, 301))
    assert all(a["p_include"] >= b["p_include"] for a, b in zip(queue, queue[1:]))


def test_wide_export_registration_groups_match(spark, data_root):
    d = _dir(data_root, "odd")
    wide = Q.trials_with_results_wide(spark, d).collect()
    regs = {}
    for r in Q.deduplicated_registrations(spark, d).collect():
        regs.setdefault(r["id"], {})[r["n_trn"]] = (r["trn"], r["registry"], r["source"])
    width = max(int(c.split("_")[1]) for c in wide[0].asDict() if c.startswith("trn_"))
    for row in wide:
        got = {k: (row[f"trn_{k}"], row[f"registry_{k}"], row[f"source_{k}"])
               for k in range(1, width + 1) if row[f"trn_{k}"] is not None}
        assert got == regs.get(row["id"], {}), row["id"]
