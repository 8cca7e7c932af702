"""Physical plans of every job: no Cartesian products, no nested-loop joins, no Python row evaluation."""

import contextlib
import io
import inspect

import pytest

from pubtrace import queries as Q

JOBS = [name for name, fn in inspect.getmembers(Q, inspect.isfunction)
        if fn.__module__ == Q.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
        and not name.endswith("_stream") and name not in ("study", "build_database_run", "publish_report_tables")]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_operators(spark, data_root, name):
    df = getattr(Q, name)(spark, f"{data_root}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_filter_reaches_the_scan(spark, data_root):
    plan = _plan(Q.latest_manual_results(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(source_file), StringStartsWith(source_file," in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(Q.unmatched_registry_scrapes(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all(s in ("ReadSchema: struct<trial_id:string>", "ReadSchema: struct<trialid:string>")
                           for s in schemas), schemas


def test_wide_trial_rows_are_moved_once(spark, data_root):
    from pubtrace.plans.trials import assemble_trials

    inputs = Q.study(spark, f"{data_root}/sf0.001").inputs
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            assemble_trials(inputs.ictrp_trials, inputs.registry_scrapes, inputs.manual_trials).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [part for part in out.getvalue().split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert shuffles and sum("public_title" in part for part in shuffles) <= 1


def test_wide_results_are_joined_once(spark, data_root, monkeypatch):
    from pubtrace.operators import skew
    from pubtrace.plans import results
    from pubtrace.plans.study import Study

    joined, join = [], skew.salted_join

    def noted(big, *args, **kwargs):
        joined.append("comments" in big.columns)
        return join(big, *args, **kwargs)

    monkeypatch.setattr(skew, "salted_join", noted)
    monkeypatch.setattr(results, "salted_join", noted)
    assert Study.load(spark, f"{data_root}/sf0.001").deduplicated_results.count() > 0
    assert sum(joined) == 1


def test_exclusion_checks_run_before_results_are_moved(spark, data_root):
    plan = _plan(Q.unexplained_excluded_results(spark, f"{data_root}/sf0.001"))
    parts = [part.strip() for part in plan.split("\n\n")]
    scans = [i for i, part in enumerate(parts) if ") Scan parquet" in part.split("\n")[0] and "manual_results" in part]
    first_filters = [next(part for part in parts[i:] if ") Filter" in part.split("\n")[0]) for i in scans]
    assert scans and all("date_publication" in f and "pub_type" in f for f in first_filters), first_filters
