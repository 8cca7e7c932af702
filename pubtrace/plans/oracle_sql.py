"""Reference SQL (DuckDB dialect) for the study's queries, used as independent test oracles.

Each constant is a complete query over the raw tables registered as views under their own
names (``ictrp_trials``, ``registry_scrapes``, ``manual_trials``, ``manual_results``,
``verified_results``, ``search_responses``). They restate what each job returns in plain
relational terms, without the Spark-side concerns (skew, partitioning, checkpoints).
"""

from __future__ import annotations

from pubtrace.config import REGISTRY_PREFERENCE
from pubtrace.functions.identifiers import REGISTRY_SHAPES


def _registry(col: str) -> str:
    return "CASE " + " ".join(f"WHEN regexp_full_match({col}, '{pat}') THEN '{name}'"
                              for name, pat in REGISTRY_SHAPES) + " END"


def _pref(col: str) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{name}' THEN {i + 1}" for i, name in enumerate(REGISTRY_PREFERENCE)) \
        + f" ELSE {len(REGISTRY_PREFERENCE) + 1} END"


def _canon(col: str) -> str:
    y = f"(CASE WHEN starts_with({col}, 'EUCTR20') THEN regexp_replace({col}, '-[A-Z]{{2}}', '') ELSE {col} END)"
    return f"(CASE WHEN starts_with({y}, '20') THEN 'EUCTR' || {y} ELSE {y} END)"


_MAIN = "NOT contains({c}, 'other') AND NOT contains({c}, 'interim')"
_ROUTES = {"any": None, "article": "full_results_journal_article", "preprint": "full_results_preprint",
           "summary": "summary_results"}
_RESULT_COLS = "trn, search_type, pub_type, search_engine, doi, pmid, cord_id, url, date_publication, " \
               "date_completion, comments"


def _ttp_sql(name: str, cutoff: str, with_interim: bool) -> str:
    type_filter = "NOT contains(pub_type, 'other')" if with_interim else _MAIN.format(c="pub_type")
    aggs = [f"max(CASE WHEN {_MAIN.format(c='pub_type')} THEN date_completion END) AS cd_pub"]
    for r, t in _ROUTES.items():
        cond = _MAIN.format(c="pub_type") if t is None else f"pub_type = '{t}'"
        aggs.append(f"min(CASE WHEN {cond} THEN date_publication END) AS date_publication_{r}")
    routes = list(_ROUTES)
    if with_interim:
        aggs.append("min(date_publication) AS date_publication_any_w_interim")
        routes.append("any_w_interim")
    flags = [f"date_publication_{r} IS NOT NULL AS publication_{r}" for r in routes]
    times = []
    for r in routes:
        tested = "date_publication_any" if r == "any_w_interim" else f"date_publication_{r}"
        times.append(f"CAST(date_diff('day', date_completion, CASE WHEN {tested} IS NOT NULL "
                     f"THEN date_publication_{r} ELSE date_cutoff END) AS INTEGER) AS time_publication_{r}")
    return f"""
{name}_c AS (SELECT * FROM dresults WHERE id IN (SELECT id FROM cohort)
    AND date_publication <= DATE '{cutoff}' AND {type_filter}),
{name}_a AS (SELECT id, {', '.join(aggs)} FROM {name}_c GROUP BY id),
{name}_0 AS (SELECT c.id, coalesce(a.cd_pub, c.rcd_auto) AS date_completion, DATE '{cutoff}' AS date_cutoff,
    {', '.join(f'a.date_publication_{r}' for r in routes)}
    FROM cohort c LEFT JOIN {name}_a a ON a.id = c.id),
{name} AS (SELECT id, date_completion, date_cutoff, {', '.join(f'date_publication_{r}' for r in routes)},
    {', '.join(flags)}, {', '.join(times)} FROM {name}_0)"""


PRELUDE = f"""
WITH
ids AS (SELECT index, printf('tri%05d', row_number() OVER (ORDER BY index)) AS id
    FROM (SELECT DISTINCT index FROM ictrp_trials)),
rec AS (SELECT DISTINCT * FROM ictrp_trials),
scrape AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY scraped_at) AS rn_
    FROM registry_scrapes) WHERE rn_ = 1),
trials0 AS (
  SELECT ids.id, rec.*, s.trial_status, s.pcd, s.scd AS scd_auto, s.relevant_comp_date AS rcd_auto,
         s.tabular_results, s.potential_other_results,
         CASE WHEN s.trial_id IS NOT NULL THEN TRUE END AS registry_scraped,
         m.clinical_trial, m.covid, m.withdrawn, m.rcd AS rcd_manual, m.scd AS scd_manual,
         m.cross_reg_1, m.cross_reg_source_1, m.cross_reg_2, m.cross_reg_source_2, m.cross_reg_3, m.cross_reg_source_3
  FROM rec JOIN ids ON ids.index = rec.index
  LEFT JOIN scrape s ON s.trial_id = CASE WHEN starts_with(rec.trialid, 'EUCTR20')
      THEN regexp_replace(substr(rec.trialid, 6), '-[A-Za-z]{{2}}$', '') ELSE rec.trialid END
  LEFT JOIN manual_trials m ON m.trialid = rec.trialid),
trials1 AS (SELECT *,
   coalesce(study_type IN ('Interventional', 'Prevention'), false) AS is_intervention,
   date_registration >= DATE '2020-01-01' AS is_reg_2020,
   (NOT (contains(public_title, 'Cancelled') OR contains(public_title, 'Retracted due to')))
     AND coalesce(trial_status <> 'Withdrawn', true) AND coalesce(recruitment_status <> 'Withdrawn', true)
     AS is_not_withdrawn,
   coalesce(rcd_auto < DATE '2020-07-01', false) AS is_rcd_cutoff_1,
   (tabular_results = 1) OR (potential_other_results = 1) AS has_auto_reg_results_cutoff_1,
   clinical_trial AS is_clinical_trial_manual, covid AS is_covid_manual, NOT withdrawn AS is_not_withdrawn_manual,
   rcd_manual < DATE '2020-07-01' AS is_rcd_cutoff_1_manual
   FROM trials0),
trials2 AS (SELECT *, is_intervention AND is_reg_2020 AND is_not_withdrawn AS is_eligible_study FROM trials1),
flags AS (SELECT *, is_eligible_study AND (is_rcd_cutoff_1 OR has_auto_reg_results_cutoff_1) AS is_searched_cutoff_1,
   is_eligible_study AND is_rcd_cutoff_1 AND is_clinical_trial_manual AND is_covid_manual
     AND is_not_withdrawn_manual AS is_analysis_pop_cutoff_1 FROM trials2),
cand AS (
  SELECT id, 0 AS k, 0 AS pos, {_canon('trialid')} AS trn, 'ictrp' AS source FROM flags
  UNION ALL SELECT id, 1, 1, {_canon('cross_reg_1')}, cross_reg_source_1 FROM flags
  UNION ALL SELECT id, 1, 2, {_canon('cross_reg_2')}, cross_reg_source_2 FROM flags
  UNION ALL SELECT id, 1, 3, {_canon('cross_reg_3')}, cross_reg_source_3 FROM flags
  UNION ALL SELECT id, 2, pos, trn, 'ictrp' FROM (
    SELECT id, unnest(parts) AS trn, generate_subscripts(parts, 1) AS pos
    FROM (SELECT id, string_split(cross_registrations, '; ') AS parts FROM flags
          WHERE cross_registrations IS NOT NULL AND cross_registrations <> 'None'))),
cand2 AS (SELECT *, row_number() OVER (PARTITION BY id, trn ORDER BY k, pos) AS first_ FROM cand
    WHERE trn IS NOT NULL AND NOT (k = 2 AND trn = 'None')),
regs AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY k, pos) AS INTEGER) AS n_trn, source, trn,
    {_registry('trn')} AS registry FROM cand2 WHERE first_ = 1),
shared AS (SELECT trn, count(*) AS dupe_count FROM regs GROUP BY trn HAVING count(*) > 1),
dm0 AS (SELECT r.trn, r.id, f.trialid, {_registry('f.trialid')} AS trialid_registry
    FROM regs r JOIN shared s ON s.trn = r.trn JOIN flags f ON f.id = r.id),
dm1 AS (SELECT *, {_pref('trialid_registry')} AS pref_ FROM dm0),
dm2 AS (SELECT *, row_number() OVER (PARTITION BY trn ORDER BY pref_, id) AS rank_,
    first_value(id) OVER (PARTITION BY trn ORDER BY pref_, id) AS primary_ FROM dm1),
dmap AS (SELECT id, trialid, trn, trialid_registry, CAST(rank_ AS INTEGER) AS rank, rank_ >= 2 AS is_dupe,
    CASE WHEN rank_ >= 2 THEN primary_ END AS dupe_primary FROM dm2),
dflags AS (SELECT id, min(dupe_primary) AS dupe_primary FROM dmap WHERE is_dupe GROUP BY id),
dtrials AS (SELECT f.*, d.dupe_primary, d.dupe_primary IS NOT NULL AS is_dupe
    FROM flags f LEFT JOIN dflags d ON d.id = f.id),
dr0 AS (SELECT coalesce(d.dupe_primary, r.id) AS id, r.id AS oid, r.n_trn AS on_, r.source, r.trn, r.registry
    FROM regs r LEFT JOIN dflags d ON d.id = r.id),
dr1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trn ORDER BY oid, on_) AS rn_ FROM dr0)
    WHERE rn_ = 1),
dregs AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY {_pref('registry')}, oid, on_) AS INTEGER)
    AS n_trn, source, trn, registry FROM dr1),
snap AS (SELECT max(regexp_extract(source_file, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)) AS d FROM manual_results),
newest AS (SELECT * EXCLUDE (source_file) FROM manual_results
    WHERE starts_with(source_file, (SELECT d FROM snap))),
linked AS (SELECT f.id, CASE WHEN f.id IS NOT NULL THEN 'see `trials`' ELSE n.trialid END AS trn,
    n.search_type, n.pub_type, n.search_engine, n.doi, n.pmid, n.cord_id, n.url, n.date_publication,
    n.date_completion, n.comments FROM newest n LEFT JOIN flags f ON f.trialid = n.trialid),
unseen AS (SELECT v.* FROM verified_results v WHERE v.trn_1 IS NULL
    AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.doi IS NOT DISTINCT FROM v.doi)
    AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.pmid IS NOT DISTINCT FROM v.pmid)),
results AS (SELECT * FROM linked UNION ALL BY NAME
    SELECT NULL::VARCHAR AS id, 'no TRN found' AS trn, 'results_check' AS search_type, pub_type,
      NULL::VARCHAR AS search_engine, doi, pmid, cord_id, url,
      CASE WHEN regexp_full_match(date_publication, '202[01]-[0-9]{{2}}') THEN TRY_CAST(date_publication || '-01' AS DATE)
           WHEN regexp_full_match(date_publication, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date_publication AS DATE)
      END AS date_publication, date_completion, NULL::VARCHAR AS comments FROM unseen),
dresults AS (SELECT coalesce(d.dupe_primary, r.id) AS id, r.trn, r.search_type, r.pub_type, r.search_engine,
    r.doi, r.pmid, r.cord_id, r.url, r.date_publication, r.date_completion, r.comments
    FROM results r LEFT JOIN dflags d ON d.id = r.id),
screen AS (SELECT *, NOT is_dupe AS is_not_dupe FROM dtrials),
cohort_full AS (SELECT * FROM screen WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1
    AND is_clinical_trial_manual AND is_covid_manual AND is_not_withdrawn_manual AND is_not_dupe),
cohort AS (SELECT id, trialid, rcd_auto,
    CASE WHEN regexp_full_match(trim(target_enrollment), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN CAST(trim(target_enrollment) AS DOUBLE) END AS target_enrollment FROM cohort_full),
included AS (SELECT * FROM dresults WHERE id IN (SELECT id FROM cohort)
    AND date_publication <= DATE '2020-08-15' AND {_MAIN.format(c='pub_type')}),
{_ttp_sql('ttp', '2020-08-15', True)},
{_ttp_sql('ttp3', '2020-10-01', False)},
subj AS ({' UNION ALL '.join(f"SELECT id, '{r}' AS route, time_publication_{r} AS time, publication_{r} AS event FROM ttp"
                              for r in _ROUTES)}),
km0 AS (SELECT route, time, count(*) FILTER (WHERE event) AS n_event, count(*) FILTER (WHERE NOT event) AS n_censor,
    count(*) AS n_at FROM subj WHERE time IS NOT NULL AND time >= 0 GROUP BY route, time),
km1 AS (SELECT *, sum(n_at) OVER (PARTITION BY route ORDER BY time DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk FROM km0),
km2 AS (SELECT *, product(1.0 - n_event::DOUBLE / n_risk) OVER w AS surv,
    sum(CASE WHEN n_risk > n_event THEN n_event::DOUBLE / (n_risk * (n_risk - n_event)) END) OVER w AS gsum,
    max(CASE WHEN n_risk = n_event THEN 1 ELSE 0 END) OVER w AS undefined_
    FROM km1 WINDOW w AS (PARTITION BY route ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
km AS (SELECT route, CAST(time AS INTEGER) AS time, n_risk::BIGINT AS n_risk, n_event::BIGINT AS n_event,
    n_censor::BIGINT AS n_censor, surv, 1 - surv AS cum_incidence,
    CASE WHEN surv > 0 AND undefined_ = 0 THEN surv * sqrt(gsum) END AS std_err,
    CASE WHEN surv > 0 AND undefined_ = 0 THEN surv * exp(-1.959964 * sqrt(gsum)) END AS lower,
    CASE WHEN surv > 0 AND undefined_ = 0 THEN least(surv * exp(1.959964 * sqrt(gsum)), 1.0) END AS upper FROM km2)
"""

# Each body is appended to the prelude; it may add CTEs after a leading comma.
BODIES = {
    "trial_surrogate_ids": "SELECT index, id FROM ids",
    "clean_trials": """SELECT id, index, trialid, source_register, trial_status, rcd_auto, scd_auto, tabular_results,
        potential_other_results, registry_scraped, clinical_trial, covid, withdrawn, rcd_manual, scd_manual
        FROM flags""",
    "trial_eligibility_flags": """SELECT id, is_intervention, is_reg_2020, is_not_withdrawn, is_eligible_study,
        is_rcd_cutoff_1, has_auto_reg_results_cutoff_1, is_searched_cutoff_1, is_clinical_trial_manual,
        is_covid_manual, is_not_withdrawn_manual, is_rcd_cutoff_1_manual, is_analysis_pop_cutoff_1 FROM flags""",
    "build_registrations": "SELECT id, n_trn, source, trn, registry FROM regs",
    "shared_registration_numbers": """SELECT r.trn, s.dupe_count, r.id, r.n_trn, r.source, r.registry
        FROM regs r JOIN shared s ON s.trn = r.trn""",
    "latest_manual_results": "SELECT * FROM newest",
    "link_results": f"SELECT id, {_RESULT_COLS} FROM results",
    "duplicate_trial_map": "SELECT * FROM dmap",
    "deduplicated_trials": "SELECT id, trialid, is_dupe, dupe_primary FROM dtrials",
    "deduplicated_registrations": "SELECT * FROM dregs",
    "deduplicated_results": f"SELECT id, {_RESULT_COLS} FROM dresults",
    "screen_cohort": "SELECT * FROM cohort",
    "included_results": f"SELECT id, {_RESULT_COLS} FROM included",
    "reporting_rate": """SELECT (SELECT count(*) FROM cohort) AS n_cohort, (SELECT count(*) FROM included) AS n_results,
        (SELECT count(DISTINCT id) FROM included) AS n_trials_w_results,
        CASE WHEN (SELECT count(*) FROM cohort) > 0 THEN (SELECT count(DISTINCT id) FROM included)::DOUBLE
             / (SELECT count(*) FROM cohort) END AS p_trials_w_results""",
    "time_to_publication": "SELECT * FROM ttp",
    "time_to_publication_3mo": "SELECT * FROM ttp3",
    "kaplan_meier_curves": "SELECT * FROM km",
    "median_time_to_publication": """SELECT r.route,
        (SELECT count(*) FROM subj s WHERE s.route = r.route AND s.time < 0) AS n_negative,
        (SELECT count(*) FROM subj s WHERE s.route = r.route AND s.time >= 0) AS n_subjects,
        (SELECT count(*) FROM subj s WHERE s.route = r.route AND s.time >= 0 AND s.event) AS n_events,
        (SELECT CAST(min(time) AS INTEGER) FROM km k WHERE k.route = r.route AND k.surv <= 0.5) AS median_time
        FROM (VALUES ('any'), ('article'), ('preprint'), ('summary')) r(route)""",
    "risk_table": """, sub AS (SELECT * FROM subj WHERE time IS NOT NULL AND time >= 0),
        marks AS (SELECT route, CAST(unnest(generate_series(0, max(time), 30)) AS INTEGER) AS mark FROM sub GROUP BY route)
        SELECT m.route, m.mark,
          (SELECT count(*) FROM sub s WHERE s.route = m.route AND s.time >= m.mark) AS n_risk,
          (SELECT count(*) FROM sub s WHERE s.route = m.route AND s.time <= m.mark AND s.event) AS cum_events,
          (SELECT count(*) FROM sub s WHERE s.route = m.route AND s.time <= m.mark AND NOT s.event) AS cum_censored
        FROM marks m""",
    "route_lag_summary": """, seg AS (SELECT *, CASE WHEN publication_preprint AND publication_article THEN 'both'
            WHEN publication_preprint THEN 'preprint_only' WHEN publication_article THEN 'article_only' END AS segment
            FROM ttp),
        vals AS (
          SELECT 'both' AS segment, 'preprint_to_article' AS metric,
                 date_diff('day', date_publication_preprint, date_publication_article)::DOUBLE AS v FROM seg WHERE segment = 'both'
          UNION ALL SELECT 'both', 'time_to_preprint', time_publication_preprint FROM seg WHERE segment = 'both'
          UNION ALL SELECT 'both', 'time_to_article', time_publication_article FROM seg WHERE segment = 'both'
          UNION ALL SELECT 'preprint_only', 'time_to_preprint', time_publication_preprint FROM seg WHERE segment = 'preprint_only'
          UNION ALL SELECT 'preprint_only', 'completion_to_cutoff', time_publication_article FROM seg WHERE segment = 'preprint_only'
          UNION ALL SELECT 'preprint_only', 'preprint_to_cutoff',
                 date_diff('day', date_publication_preprint, DATE '2020-08-15') FROM seg WHERE segment = 'preprint_only'
          UNION ALL SELECT 'article_only', 'time_to_article', time_publication_article FROM seg WHERE segment = 'article_only'),
        keys AS (SELECT * FROM (VALUES ('both', 'preprint_to_article'), ('both', 'time_to_preprint'),
            ('both', 'time_to_article'), ('preprint_only', 'time_to_preprint'), ('preprint_only', 'completion_to_cutoff'),
            ('preprint_only', 'preprint_to_cutoff'), ('article_only', 'time_to_article')) k(segment, metric)),
        q AS (SELECT segment, metric, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
            quantile_cont(v, 0.75) AS q3 FROM vals WHERE v IS NOT NULL GROUP BY segment, metric)
        SELECT k.segment, k.metric, coalesce(q.n, 0) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr
        FROM keys k LEFT JOIN q USING (segment, metric)""",
    "first_publication_by_route": """SELECT id, min(date_publication) AS first_any,
        min(date_publication) FILTER (WHERE pub_type = 'full_results_journal_article') AS first_article,
        min(date_publication) FILTER (WHERE pub_type = 'full_results_preprint') AS first_preprint,
        min(date_publication) FILTER (WHERE pub_type = 'summary_results') AS first_summary,
        min(date_publication) FILTER (WHERE contains(pub_type, 'interim')) AS first_interim
        FROM dresults WHERE id IS NOT NULL GROUP BY id""",
    "latest_completion_per_trial": """SELECT id, max(date_completion) AS latest_completion,
        count(DISTINCT date_completion) AS n_completion_dates FROM dresults
        WHERE id IS NOT NULL AND date_completion IS NOT NULL GROUP BY id""",
    "upsert_completion_dates": """, upd AS (SELECT id, max(date_completion) AS d FROM included
            WHERE date_completion IS NOT NULL GROUP BY id)
        SELECT c.id, coalesce(u.d, c.rcd_auto) AS date_completion,
          CASE WHEN u.id IS NOT NULL THEN 'publication' ELSE 'registry' END AS origin
        FROM cohort c LEFT JOIN upd u ON u.id = c.id""",
    "result_doi_conflicts": """SELECT doi, count(DISTINCT id) AS n_trials, count(*) AS n_rows FROM dresults
        WHERE doi IS NOT NULL AND id IS NOT NULL GROUP BY doi HAVING count(DISTINCT id) >= 2""",
    "result_counts_by_type": """SELECT pub_type, search_type, search_engine, count(*) AS n FROM dresults
        GROUP BY ALL""",
    "unlinked_results": """SELECT trn, count(*) AS n_results, count(date_publication) AS n_dated FROM dresults
        WHERE id IS NULL GROUP BY trn""",
    "top_trials_by_result_count": """SELECT CAST(row_number() OVER (ORDER BY n_results DESC, id) AS INTEGER) AS rank,
        id, n_results FROM (SELECT id, count(*) AS n_results FROM dresults WHERE id IS NOT NULL GROUP BY id)
        ORDER BY n_results DESC, id LIMIT 10""",
    "results_per_trial_distribution": """SELECT n_results, count(*) AS n_trials FROM (SELECT id, count(*) AS n_results
        FROM dresults WHERE id IS NOT NULL GROUP BY id) GROUP BY n_results""",
    "unseen_verified_results": """SELECT v.doi, v.pmid, v.pub_type, v.date_publication FROM verified_results v
        WHERE v.trn_1 IS NULL AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.doi = v.doi)
        AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.pmid = v.pmid)""",
    "quarantine_invalid_results": """, q AS (SELECT *, CASE
          WHEN NOT coalesce(pub_type IN ('full_results_journal_article', 'full_results_preprint', 'summary_results',
               'interim_results_journal_article', 'interim_results_preprint', 'interim_result', 'other'), false)
               THEN 'bad_pub_type'
          WHEN NOT coalesce(search_type IN ('trn', 'results_check', 'registry', 'keywords'), false) THEN 'bad_search_type'
          WHEN date_publication IS NULL THEN 'no_publication_date'
          WHEN date_publication > CAST((SELECT d FROM snap) AS DATE) THEN 'published_after_snapshot' END AS reason
          FROM newest)
        SELECT trialid, doi, pmid, pub_type, date_publication, reason FROM q WHERE reason IS NOT NULL""",
    "sensitivity_scenarios": f""", cf AS (SELECT c.id FROM cohort c JOIN cohort_full f ON f.id = c.id
            WHERE f.scd_auto < DATE '2020-07-01'),
        s1 AS (SELECT * FROM included WHERE id IN (SELECT id FROM cf)),
        s2 AS (SELECT * FROM dresults WHERE id IN (SELECT id FROM cohort) AND date_publication <= DATE '2020-08-15'
            AND NOT contains(pub_type, 'other')),
        s3 AS (SELECT * FROM dresults WHERE id IN (SELECT id FROM cohort) AND date_publication <= DATE '2020-10-01'
            AND {_MAIN.format(c='pub_type')})
        SELECT 'scd_cutoff' AS scenario, (SELECT count(*) FROM cf) AS n_trials, (SELECT count(*) FROM s1) AS n_results,
          (SELECT count(*) FROM s1 WHERE contains(pub_type, 'interim')) AS n_interim_results,
          (SELECT count(DISTINCT id) FROM s1) AS n_trials_w_results,
          (SELECT count(DISTINCT id) FROM s1)::DOUBLE / nullif((SELECT count(*) FROM cf), 0) AS p_trials_w_results
        UNION ALL SELECT 'interim', (SELECT count(*) FROM cohort), (SELECT count(*) FROM s2),
          (SELECT count(*) FROM s2 WHERE contains(pub_type, 'interim')), (SELECT count(DISTINCT id) FROM s2),
          (SELECT count(DISTINCT id) FROM s2)::DOUBLE / nullif((SELECT count(*) FROM cohort), 0)
        UNION ALL SELECT 'follow_up_3mo', (SELECT count(*) FROM cohort), (SELECT count(*) FROM s3),
          (SELECT count(*) FROM s3 WHERE contains(pub_type, 'interim')), (SELECT count(DISTINCT id) FROM s3),
          (SELECT count(DISTINCT id) FROM s3)::DOUBLE / nullif((SELECT count(*) FROM cohort), 0)""",
    "sensitivity_latest_completion": """, cands AS (
            SELECT id, rcd_auto AS d, 1 AS src FROM cohort_full UNION ALL SELECT id, rcd_manual, 2 FROM cohort_full
            UNION ALL SELECT id, date_completion, 3 FROM dresults WHERE date_completion IS NOT NULL),
        per AS (SELECT id, max(d) AS latest, count(*) FILTER (WHERE d IS NULL) AS nulls,
            arg_max(-src, (d, -src)) AS neg FROM cands GROUP BY id),
        ok AS (SELECT id, latest, -neg AS src, id IN (SELECT id FROM included) AS has_result FROM per WHERE nulls = 0)
        SELECT count(*) FILTER (WHERE src = 1) AS n_latest_auto, count(*) FILTER (WHERE src = 2) AS n_latest_manual,
          count(*) FILTER (WHERE src = 3) AS n_latest_publication,
          count(*) FILTER (WHERE latest <= DATE '2020-06-30') AS n_trials_complete,
          count(*) FILTER (WHERE latest <= DATE '2020-06-30' AND coalesce(has_result, false))
            AS n_trials_complete_w_results,
          (count(*) FILTER (WHERE latest <= DATE '2020-06-30' AND coalesce(has_result, false)))::DOUBLE
            / nullif(count(*) FILTER (WHERE latest <= DATE '2020-06-30'), 0) AS p_trials_complete_w_results FROM ok""",
    "excluded_cross_registrations": """SELECT r.* FROM dregs r WHERE r.id IN (SELECT id FROM flags
        WHERE is_eligible_study IS TRUE AND is_rcd_cutoff_1 IS FALSE)""",
    "registry_reporting_rates": """, r AS (SELECT d.*, d.id IN (SELECT id FROM included) AS hit FROM dregs d
            WHERE d.id IN (SELECT id FROM cohort))
        SELECT registry, count(*) AS n_reg, count(*) FILTER (WHERE hit) AS n_results,
          (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS prop_results,
          printf('%.1f%% (%d/%d)', round_even(100.0 * count(*) FILTER (WHERE hit) / count(*), 1),
                 count(*) FILTER (WHERE hit), count(*)) AS label FROM r GROUP BY registry""",
    "reporting_rate_by_registration_month": """SELECT strftime(f.date_registration, '%Y-%m') AS registration_month,
        count(*) AS n_trials, count(*) FILTER (WHERE f.id IN (SELECT id FROM included)) AS n_trials_w_results,
        (count(*) FILTER (WHERE f.id IN (SELECT id FROM included)))::DOUBLE / count(*) AS p_trials_w_results
        FROM cohort_full f GROUP BY 1""",
    "reporting_rate_by_country_group": """SELECT CASE WHEN contains(countries, ',') THEN 'Multinational' ELSE countries END
        AS country_group, count(*) AS n_trials, count(*) FILTER (WHERE f.id IN (SELECT id FROM included))
        AS n_trials_w_results, (count(*) FILTER (WHERE f.id IN (SELECT id FROM included)))::DOUBLE / count(*)
        AS p_trials_w_results FROM cohort_full f GROUP BY 1""",
    "publication_route_counts": """SELECT CASE i.pub_type WHEN 'full_results_preprint' THEN 'Full Preprint'
          WHEN 'full_results_journal_article' THEN 'Full Journal Article' WHEN 'summary_results' THEN 'Registry Results'
          END AS route,
        CASE WHEN f.retrospective_registration THEN 'Retrospective' WHEN NOT f.retrospective_registration
          THEN 'Prospective' END AS registration,
        CASE WHEN contains(f.countries, ',') THEN 'Multinational' ELSE f.countries END AS country_group, count(*) AS n
        FROM included i LEFT JOIN flags f ON f.id = i.id GROUP BY ALL""",
    "publication_route_sets": """SELECT DISTINCT id, CASE pub_type WHEN 'full_results_preprint' THEN 'Preprint'
        WHEN 'full_results_journal_article' THEN 'Journal Article' WHEN 'summary_results' THEN 'Registry Results' END
        AS pub_type FROM included""",
    "publication_delay_distribution": """SELECT route, CAST(floor(time / 30.0) * 30 AS INTEGER) AS bin_start, count(*) AS n
        FROM subj WHERE event AND time IS NOT NULL GROUP BY ALL""",
    "time_to_publication_by_registry": """, s AS (SELECT """ + _registry("c.trialid") + """ AS registry,
            t.time_publication_any AS time, t.publication_any AS event FROM ttp t JOIN cohort c ON c.id = t.id
            WHERE t.time_publication_any IS NOT NULL AND t.time_publication_any >= 0),
        a AS (SELECT registry, time, count(*) FILTER (WHERE event) AS n_event, count(*) AS n_at FROM s GROUP BY ALL),
        b AS (SELECT *, sum(n_at) OVER (PARTITION BY registry ORDER BY time DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk FROM a)
        SELECT registry, CAST(time AS INTEGER) AS time, n_risk::BIGINT AS n_risk, n_event::BIGINT AS n_event,
          product(1.0 - n_event::DOUBLE / n_risk) OVER (PARTITION BY registry ORDER BY time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surv FROM b""",
    "completion_date_agreement": """, c AS (SELECT CASE WHEN rcd_auto IS NULL AND rcd_manual IS NULL THEN 'both_missing'
            WHEN rcd_manual IS NULL THEN 'auto_only' WHEN rcd_auto IS NULL THEN 'manual_only'
            WHEN rcd_auto = rcd_manual THEN 'equal' WHEN rcd_manual > rcd_auto THEN 'manual_later'
            ELSE 'manual_earlier' END AS category, date_diff('day', rcd_auto, rcd_manual) AS days FROM flags),
        k AS (SELECT * FROM (VALUES ('both_missing'), ('auto_only'), ('manual_only'), ('equal'), ('manual_later'),
            ('manual_earlier')) v(category))
        SELECT k.category, count(c.category) AS n,
          CASE WHEN k.category IN ('manual_later', 'manual_earlier') THEN median(c.days)::DOUBLE END AS median_days
        FROM k LEFT JOIN c ON c.category = k.category GROUP BY k.category""",
    "unmatched_registry_scrapes": """SELECT trial_id, count(*) AS n_rows FROM registry_scrapes
        WHERE trial_id NOT IN (SELECT CASE WHEN starts_with(trialid, 'EUCTR20')
          THEN regexp_replace(substr(trialid, 6), '-[A-Za-z]{2}$', '') ELSE trialid END FROM ictrp_trials)
        GROUP BY trial_id""",
    "manual_trials_outside_ictrp": """SELECT trialid, source_register FROM manual_trials
        WHERE trialid NOT IN (SELECT trialid FROM ictrp_trials)""",
    "ictrp_cross_registration_list": """SELECT index, trialid, CAST(pos AS INTEGER) AS position, trn FROM (
        SELECT index, trialid, unnest(parts) AS trn, generate_subscripts(parts, 1) AS pos FROM (
          SELECT index, trialid, string_split(cross_registrations, '; ') AS parts FROM rec
          WHERE cross_registrations IS NOT NULL AND cross_registrations <> 'None'))""",
    "trial_key_violations": """SELECT 'whole_row' AS kind, index, trialid, source_register, count(*) AS n
        FROM ictrp_trials GROUP BY ALL HAVING count(*) > 1
        UNION ALL SELECT 'key', NULL::BIGINT, trialid, source_register, count(*) FROM rec
        GROUP BY trialid, source_register HAVING count(*) > 1""",
    "registry_status_changes": """, s AS (SELECT DISTINCT * FROM registry_scrapes),
        v AS (SELECT trial_id, count(*) AS n_versions FROM (SELECT DISTINCT trial_id, trial_status, pcd, scd,
            relevant_comp_date, tabular_results, potential_other_results FROM s) GROUP BY trial_id)
        SELECT v.trial_id, v.n_versions, min(s.scraped_at) AS first_scraped_at, max(s.scraped_at) AS last_scraped_at,
          first(s.trial_status ORDER BY s.scraped_at) AS first_status,
          first(s.trial_status ORDER BY s.scraped_at DESC) AS last_status
        FROM v JOIN s ON s.trial_id = v.trial_id WHERE v.n_versions >= 2 GROUP BY v.trial_id, v.n_versions""",
    "search_period": """SELECT min(strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS search_start,
        max(strptime(end_date, '%Y-%m-%d %H:%M:%S')) AS search_end, count(*) AS n_responses FROM search_responses
        WHERE start_date <> 'Start Date' AND NOT starts_with(start_date, '{"ImportId"')
        AND lower(trim(finished)) = 'true' AND TRY_CAST(trim(progress) AS DOUBLE) = 100""",
    "searcher_workload": """SELECT searcher, count(*) AS n_responses, count(*) FILTER (WHERE finished = 'True') AS n_finished,
        median(TRY_CAST(duration_in_seconds AS DOUBLE)) FILTER (WHERE finished = 'True') AS median_duration,
        (count(*) FILTER (WHERE finished = 'True' AND results_found <> '' AND results_found = 'Yes'))::DOUBLE
          / nullif(count(*) FILTER (WHERE finished = 'True' AND results_found <> ''), 0) AS p_found
        FROM search_responses WHERE start_date <> 'Start Date' AND NOT starts_with(start_date, '{"ImportId"')
        GROUP BY searcher""",
}

BODIES.update({
    "screening_counts": """, t AS (SELECT * FROM screen),
        c AS (
          SELECT 0 AS step, 'ictrp_all' AS name, TRUE AS value, count(*) AS n FROM t
          UNION ALL SELECT 1, 'is_reg_2020', is_reg_2020, count(*) FROM t GROUP BY 3
          UNION ALL SELECT 2, 'is_intervention', is_intervention, count(*) FROM t WHERE is_reg_2020 GROUP BY 3
          UNION ALL SELECT 3, 'is_not_withdrawn', is_not_withdrawn, count(*) FROM t
            WHERE is_reg_2020 AND is_intervention GROUP BY 3
          UNION ALL SELECT 4, 'is_rcd_cutoff_1', is_rcd_cutoff_1, count(*) FROM t
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn GROUP BY 3
          UNION ALL SELECT 5, 'is_clinical_trial_manual', is_clinical_trial_manual, count(*) FROM t
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 GROUP BY 3
          UNION ALL SELECT 6, 'is_covid_manual', is_covid_manual, count(*) FROM t
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1
              AND is_clinical_trial_manual GROUP BY 3
          UNION ALL SELECT 7, 'is_not_withdrawn_manual', is_not_withdrawn_manual, count(*) FROM t
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1
              AND is_clinical_trial_manual AND is_covid_manual GROUP BY 3
          UNION ALL SELECT 8, 'is_not_dupe', is_not_dupe, count(*) FROM t
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1
              AND is_clinical_trial_manual AND is_covid_manual AND is_not_withdrawn_manual GROUP BY 3)
        SELECT name, value, n FROM c WHERE n > 0""",
    "manual_cross_registration_slots": """SELECT trialid, CAST(slot AS INTEGER) AS slot, trn, registry, source FROM (
          SELECT trialid, 0 AS slot, trialid AS trn, source_register AS registry, 'manual_primary' AS source
            FROM manual_trials
          UNION ALL SELECT trialid, 1, cross_reg_1, cross_reg_registry_1, cross_reg_source_1 FROM manual_trials
          UNION ALL SELECT trialid, 2, cross_reg_2, cross_reg_registry_2, cross_reg_source_2 FROM manual_trials
          UNION ALL SELECT trialid, 3, cross_reg_3, cross_reg_registry_3, cross_reg_source_3 FROM manual_trials)
        WHERE trn IS NOT NULL""",
    "publication_route_combinations": """, sets AS (SELECT DISTINCT id, CASE pub_type
            WHEN 'full_results_preprint' THEN 'Preprint' WHEN 'full_results_journal_article' THEN 'Journal Article'
            WHEN 'summary_results' THEN 'Registry Results' END AS label FROM included)
        SELECT routes, count(*) AS n_trials FROM (
          SELECT id, array_to_string(list_sort(list(label) FILTER (WHERE label IS NOT NULL)), ' & ') AS routes
          FROM sets GROUP BY id) GROUP BY routes""",
    "publication_route_venn": """, sets AS (SELECT DISTINCT id, CASE pub_type
            WHEN 'full_results_preprint' THEN 'Preprint' WHEN 'full_results_journal_article' THEN 'Journal Article'
            WHEN 'summary_results' THEN 'Registry Results' END AS label FROM included),
        m AS (SELECT id, bool_or(label = 'Preprint') AS p, bool_or(label = 'Journal Article') AS a,
            bool_or(label = 'Registry Results') AS r FROM sets WHERE label IS NOT NULL GROUP BY id),
        pats AS (SELECT * FROM (VALUES (true, false, false), (false, true, false), (true, true, false),
            (false, false, true), (true, false, true), (false, true, true), (true, true, true)) v(p, a, r)),
        cnt AS (SELECT pats.p, pats.a, pats.r, count(m.id) AS n FROM pats LEFT JOIN m
            ON m.p = pats.p AND m.a = pats.a AND m.r = pats.r GROUP BY ALL)
        SELECT p AS in_preprint, a AS in_article, r AS in_registry, n,
          CASE WHEN sum(n) OVER () > 0 THEN 100.0 * n / sum(n) OVER () END AS pct FROM cnt""",
    "registry_of_identifier": f"""SELECT trn, {_registry('trn')} AS registry FROM (
          SELECT trialid AS trn FROM ictrp_trials
          UNION SELECT unnest(string_split(cross_registrations, '; ')) FROM ictrp_trials
            WHERE cross_registrations IS NOT NULL
          UNION SELECT cross_reg_1 FROM manual_trials UNION SELECT cross_reg_2 FROM manual_trials
          UNION SELECT cross_reg_3 FROM manual_trials UNION SELECT trialid FROM manual_results
          UNION SELECT trn_1 FROM verified_results UNION SELECT trn_2 FROM verified_results)
        WHERE trn IS NOT NULL AND trn <> 'None'""",
    "searched_trials_coverage": """, done AS (SELECT DISTINCT trim(trn) AS trn FROM search_responses
            WHERE start_date <> 'Start Date' AND NOT starts_with(start_date, '{"ImportId"')
            AND lower(trim(finished)) = 'true' AND TRY_CAST(trim(progress) AS DOUBLE) = 100)
        SELECT count(*) AS n_cohort, count(*) FILTER (WHERE trialid IN (SELECT trn FROM done)) AS n_searched,
          (count(*) FILTER (WHERE trialid IN (SELECT trn FROM done)))::DOUBLE / nullif(count(*), 0) AS p_searched
        FROM cohort""",
    "excluded_results_funnel": f""", r AS (SELECT d.*, f.rcd_auto, coalesce(d.id IN (SELECT id FROM cohort), false) AS inc
            FROM dresults d LEFT JOIN flags f ON f.id = d.id),
        c AS (SELECT *, {_MAIN.format(c='pub_type')} AS c1,
            NOT coalesce(inc AND date_publication <= DATE '2020-08-15' AND {_MAIN.format(c='pub_type')}, false) AS c2,
            trn <> 'no TRN found' AS c3, rcd_auto IS NOT NULL AS c4, rcd_auto <= DATE '2020-06-30' AS c5,
            date_publication IS NOT NULL AS c6, date_publication <= DATE '2020-08-15' AS c7 FROM r),
        o AS (SELECT 'all_results' AS name, TRUE AS value, count(*) AS n FROM c
          UNION ALL SELECT 'is_pub_main', c1, count(*) FROM c GROUP BY 2
          UNION ALL SELECT 'not_in_pp_analysis', c2, count(*) FROM c WHERE c1 GROUP BY 2
          UNION ALL SELECT 'has_trn', c3, count(*) FROM c WHERE c1 AND c2 GROUP BY 2
          UNION ALL SELECT 'has_cd', c4, count(*) FROM c WHERE c1 AND c2 AND c3 GROUP BY 2
          UNION ALL SELECT 'has_cd_pp', c5, count(*) FROM c WHERE c1 AND c2 AND c3 AND c4 GROUP BY 2
          UNION ALL SELECT 'has_pub_date', c6, count(*) FROM c WHERE c1 AND c2 AND c3 AND c4 AND c5 GROUP BY 2
          UNION ALL SELECT 'has_pub_date_pp', c7, count(*) FROM c WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6 GROUP BY 2)
        SELECT * FROM o WHERE n > 0""",
    "summary_results_text": """, s AS (SELECT id, time_publication_summary AS d FROM ttp WHERE publication_summary),
        sregs AS (SELECT list_sort(list(DISTINCT registry)) AS l FROM dregs WHERE id IN (SELECT id FROM s)
            AND registry IS NOT NULL),
        days AS (SELECT count(*) AS n, list(d ORDER BY d) FILTER (WHERE d IS NOT NULL) AS l FROM s)
        SELECT days.n AS n_trials,
          CASE WHEN len(coalesce(days.l, [])) = 0 THEN ''
               WHEN len(days.l) = 1 THEN days.l[1]::VARCHAR
               ELSE array_to_string(list_transform(days.l[1:len(days.l) - 1], lambda x: x::VARCHAR), ', ')
                    || ' and ' || days.l[len(days.l)]::VARCHAR END AS days_text,
          CASE WHEN len(coalesce(sregs.l, [])) = 0 THEN ''
               WHEN len(sregs.l) = 1 THEN sregs.l[1]
               ELSE array_to_string(sregs.l[1:len(sregs.l) - 1], ', ') || ' and ' || sregs.l[len(sregs.l)] END
            AS registries_text
        FROM days, sregs""",
})

_COUNTRY_GROUP = ("CASE WHEN contains(countries, ',') THEN 'Multinational' ELSE countries END")
_LUMP_COUNTRY = """, cg AS (SELECT id, """ + _COUNTRY_GROUP + """ AS g FROM cohort_full),
        cgn AS (SELECT g, count(*) AS n FROM cg WHERE g IS NOT NULL GROUP BY g),
        cl AS (SELECT cg.id, CASE WHEN cgn.n < 5 THEN 'Countries with <5 trials' ELSE cg.g END AS country_group
            FROM cg LEFT JOIN cgn ON cgn.g = cg.g)"""
_LUMP_REGISTRY = """, rg0 AS (SELECT id, CASE WHEN count(*) = 1 THEN min(registry) ELSE 'Cross-registered' END AS g
            FROM dregs WHERE id IN (SELECT id FROM cohort) GROUP BY id),
        rgn AS (SELECT g, count(*) AS n FROM rg0 WHERE g IS NOT NULL GROUP BY g),
        rl AS (SELECT rg0.id, CASE WHEN rgn.n < 3 THEN 'Registries with <3 trials' ELSE rg0.g END AS registry_group
            FROM rg0 LEFT JOIN rgn ON rgn.g = rg0.g)"""

BODIES.update({
    "trial_country_category": _LUMP_COUNTRY + """,
        lv AS (SELECT country_group, count(*) AS n FROM cl WHERE country_group IS NOT NULL GROUP BY 1),
        rk AS (SELECT country_group, CAST(row_number() OVER (ORDER BY
            CASE country_group WHEN 'Multinational' THEN 1 WHEN 'Countries with <5 trials' THEN 2
                 WHEN 'No Country Given' THEN 3 ELSE 0 END, n DESC, country_group COLLATE "binary") AS INTEGER) AS level_rank
            FROM lv)
        SELECT cl.id, cl.country_group, rk.level_rank FROM cl LEFT JOIN rk ON rk.country_group = cl.country_group""",
    "trial_registry_category": _LUMP_REGISTRY + """,
        lv AS (SELECT registry_group, count(*) AS n FROM rl WHERE registry_group IS NOT NULL GROUP BY 1),
        rk AS (SELECT registry_group, CAST(row_number() OVER (ORDER BY
            CASE registry_group WHEN 'Cross-registered' THEN 0 WHEN 'Registries with <3 trials' THEN 2 ELSE 1 END,
            n DESC, registry_group COLLATE "binary") AS INTEGER) AS level_rank FROM lv)
        SELECT rl.id, rl.registry_group, rk.level_rank FROM rl LEFT JOIN rk ON rk.registry_group = rl.registry_group""",
    "cohort_characteristics": _LUMP_COUNTRY + _LUMP_REGISTRY + """,
        b0 AS (SELECT c.id, c.target_enrollment, f.phase, rl.registry_group, cl.country_group,
            CASE WHEN c.id IN (SELECT id FROM included) THEN 'With Results' ELSE 'Without Results' END AS own
            FROM cohort c JOIN cohort_full f ON f.id = c.id LEFT JOIN rl ON rl.id = c.id LEFT JOIN cl ON cl.id = c.id),
        b AS (SELECT *, own AS stratum FROM b0 UNION ALL SELECT *, 'Overall' FROM b0),
        lg AS (SELECT stratum, 'phase' AS variable, phase AS level FROM b WHERE phase IS NOT NULL
            UNION ALL SELECT stratum, 'registry', registry_group FROM b WHERE registry_group IS NOT NULL
            UNION ALL SELECT stratum, 'countries', country_group FROM b WHERE country_group IS NOT NULL),
        st AS (SELECT * FROM (VALUES ('With Results'), ('Without Results'), ('Overall')) v(stratum)),
        cells AS (SELECT l.variable, l.level, st.stratum FROM (SELECT DISTINCT variable, level FROM lg) l, st),
        cnt AS (SELECT variable, level, stratum, count(*) AS n FROM lg GROUP BY ALL),
        den AS (SELECT variable, stratum, count(*) AS d FROM lg GROUP BY ALL)
        SELECT 'N' AS variable, NULL::VARCHAR AS level, stratum, count(*) AS n, NULL::DOUBLE AS pct,
          NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3 FROM b GROUP BY stratum
        UNION ALL
        SELECT c.variable, c.level, c.stratum, coalesce(cnt.n, 0), 100.0 * coalesce(cnt.n, 0) / den.d, NULL, NULL, NULL
        FROM cells c LEFT JOIN cnt USING (variable, level, stratum) LEFT JOIN den USING (variable, stratum)
        UNION ALL
        SELECT 'enrollment', NULL, stratum, count(target_enrollment), NULL, quantile_cont(target_enrollment, 0.25),
          quantile_cont(target_enrollment, 0.5), quantile_cont(target_enrollment, 0.75)
        FROM b WHERE target_enrollment IS NOT NULL GROUP BY stratum""",
    "snapshot_diff_results": """, dates AS (SELECT DISTINCT regexp_extract(source_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS d
            FROM manual_results WHERE regexp_extract(source_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) <> ''),
        nw AS (SELECT max(d) AS d FROM dates), pv AS (SELECT max(d) AS d FROM dates WHERE d < (SELECT d FROM nw)),
        r AS (SELECT * EXCLUDE (source_file), regexp_extract(source_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS d
            FROM manual_results),
        g AS (SELECT trialid, search_type, pub_type, search_engine, doi, pmid, cord_id, url, date_publication,
            date_completion, comments, count(*) FILTER (WHERE d = (SELECT d FROM nw)) AS a,
            count(*) FILTER (WHERE d IS NOT DISTINCT FROM (SELECT d FROM pv)) AS b FROM r GROUP BY ALL)
        SELECT CASE WHEN a > b THEN 'added' ELSE 'removed' END AS change, abs(a - b) AS n, trialid, search_type,
          pub_type, search_engine, doi, pmid, cord_id, url, date_publication, date_completion, comments
        FROM g WHERE a <> b""",
    "results_intake_stream": """SELECT m.source_file, f.id, CASE WHEN f.id IS NOT NULL THEN 'see `trials`'
        ELSE m.trialid END AS trn, m.pub_type, count(*) AS n FROM manual_results m LEFT JOIN flags f
        ON f.trialid = m.trialid GROUP BY ALL""",
    "report_metrics": """, sc AS (
          SELECT 'n_ictrp' AS metric, count(*)::DOUBLE AS value FROM screen
          UNION ALL SELECT 'n_reg_2020', count(*) FILTER (WHERE is_reg_2020) FROM screen
          UNION ALL SELECT 'n_reg_2020_ex', count(*) FILTER (WHERE NOT is_reg_2020) FROM screen
          UNION ALL SELECT 'n_intervention', count(*) FILTER (WHERE is_intervention) FROM screen WHERE is_reg_2020
          UNION ALL SELECT 'n_intervention_ex', count(*) FILTER (WHERE NOT is_intervention) FROM screen WHERE is_reg_2020
          UNION ALL SELECT 'n_not_withdrawn', count(*) FILTER (WHERE is_not_withdrawn) FROM screen
            WHERE is_reg_2020 AND is_intervention
          UNION ALL SELECT 'n_not_withdrawn_ex', count(*) FILTER (WHERE NOT is_not_withdrawn) FROM screen
            WHERE is_reg_2020 AND is_intervention
          UNION ALL SELECT 'n_rcd_cutoff_1', count(*) FILTER (WHERE is_rcd_cutoff_1) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn
          UNION ALL SELECT 'n_rcd_cutoff_1_ex', count(*) FILTER (WHERE NOT is_rcd_cutoff_1) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn
          UNION ALL SELECT 'n_clinical_trial_manual', count(*) FILTER (WHERE is_clinical_trial_manual) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1
          UNION ALL SELECT 'n_clinical_trial_manual_ex', count(*) FILTER (WHERE NOT is_clinical_trial_manual) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1
          UNION ALL SELECT 'n_covid_manual', count(*) FILTER (WHERE is_covid_manual) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual
          UNION ALL SELECT 'n_covid_manual_ex', count(*) FILTER (WHERE NOT is_covid_manual) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual
          UNION ALL SELECT 'n_not_withdrawn_manual', count(*) FILTER (WHERE is_not_withdrawn_manual) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual
              AND is_covid_manual
          UNION ALL SELECT 'n_not_withdrawn_manual_ex', count(*) FILTER (WHERE NOT is_not_withdrawn_manual) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual
              AND is_covid_manual
          UNION ALL SELECT 'n_not_dupe', count(*) FILTER (WHERE is_not_dupe) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual
              AND is_covid_manual AND is_not_withdrawn_manual
          UNION ALL SELECT 'n_not_dupe_ex', count(*) FILTER (WHERE NOT is_not_dupe) FROM screen
            WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual
              AND is_covid_manual AND is_not_withdrawn_manual),
        xr AS (SELECT * FROM dregs WHERE id IN (SELECT id FROM flags WHERE is_eligible_study IS TRUE
            AND is_rcd_cutoff_1 IS FALSE) AND n_trn > 1)
        SELECT * FROM sc
        UNION ALL SELECT 'n_full_results', (SELECT count(*) FROM included)
        UNION ALL SELECT 'n_trials_w_results', (SELECT count(DISTINCT id) FROM included)
        UNION ALL SELECT 'p_trials_w_results', (SELECT count(DISTINCT id) FROM included)::DOUBLE
            / nullif((SELECT count(*) FROM cohort), 0)
        UNION ALL SELECT 'n_trials_pub_cd', (SELECT count(DISTINCT id) FROM included WHERE date_completion IS NOT NULL)
        UNION ALL SELECT 'n_negative_any', (SELECT count(*) FROM ttp WHERE time_publication_any < 0)
        UNION ALL SELECT 'n_cd_excl_cross_registrations', (SELECT count(*) FROM xr)
        UNION ALL SELECT 'n_cd_excl_trials_w_cross_registrations', (SELECT count(DISTINCT id) FROM xr)""",
})

STANDALONE_BODIES = {
    "registry_scrape_upsert_stream": """SELECT trial_id, scraped_at, trial_status, pcd, scd, relevant_comp_date,
        tabular_results, potential_other_results FROM (SELECT *, row_number() OVER (PARTITION BY trial_id
        ORDER BY scraped_at) AS rn FROM registry_scrapes) WHERE rn = 1""",
    "search_progress_stream": """SELECT searcher, CAST(strptime(start_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS start_day,
        count(*) AS n_responses, count(*) FILTER (WHERE finished = 'True') AS n_finished FROM search_responses
        WHERE start_date <> 'Start Date' AND NOT starts_with(start_date, '{"ImportId"') GROUP BY ALL""",
    "input_quality_report": """WITH k AS (SELECT CASE WHEN starts_with(trialid, 'EUCTR20')
            THEN regexp_replace(substr(trialid, 6), '-[A-Za-z]{2}$', '') ELSE trialid END AS key FROM ictrp_trials),
        snap AS (SELECT max(regexp_extract(source_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)) AS d FROM manual_results),
        nm AS (SELECT * FROM manual_results WHERE starts_with(source_file, (SELECT d FROM snap)))
        SELECT 'ictrp_repeated_rows' AS "check", (SELECT count(*) FROM ictrp_trials)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM ictrp_trials)) AS n
        UNION ALL SELECT 'ictrp_key_repeats', (SELECT count(*) FROM (SELECT DISTINCT * FROM ictrp_trials))
            - (SELECT count(*) FROM (SELECT DISTINCT trialid, source_register FROM ictrp_trials))
        UNION ALL SELECT 'scrape_repeated_rows', (SELECT count(*) FROM registry_scrapes)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM registry_scrapes))
        UNION ALL SELECT 'scrape_unmatched', (SELECT count(DISTINCT trial_id) FROM registry_scrapes
            WHERE trial_id NOT IN (SELECT key FROM k))
        UNION ALL SELECT 'manual_trials_outside_ictrp', (SELECT count(*) FROM manual_trials
            WHERE trialid NOT IN (SELECT trialid FROM ictrp_trials))
        UNION ALL SELECT 'results_unknown_trial', (SELECT count(*) FROM nm WHERE trialid NOT IN (SELECT trialid FROM ictrp_trials))
        UNION ALL SELECT 'results_no_publication_date', (SELECT count(*) FROM nm WHERE date_publication IS NULL)
        UNION ALL SELECT 'verified_bad_date', (SELECT count(*) FROM verified_results WHERE date_publication IS NOT NULL
            AND NOT regexp_full_match(date_publication, '[0-9]{4}-(0[1-9]|1[0-2])')
            AND NOT (regexp_full_match(date_publication, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND TRY_CAST(date_publication AS DATE) IS NOT NULL))""",
}
BODIES.update(STANDALONE_BODIES)

_SURVEY_COLUMNS = ("start_date", "end_date", "status", "progress", "duration_in_seconds", "finished", "recorded_date",
                   "response_id", "searcher", "trn", "results_found")
STANDALONE_BODIES["survey_column_types"] = """WITH r AS (SELECT * FROM search_responses
        WHERE start_date <> 'Start Date' AND NOT starts_with(start_date, '{"ImportId"')),
    l AS (UNPIVOT r ON COLUMNS(*) INTO NAME column_name VALUE v),
    f AS (SELECT column_name,
        count(*) FILTER (WHERE v <> '' AND v NOT IN ('TRUE', 'FALSE', 'True', 'False', 'true', 'false', 'T', 'F')) AS nb,
        count(*) FILTER (WHERE v <> '' AND NOT regexp_full_match(v,
            '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS nd,
        count(*) FILTER (WHERE v <> '' AND NOT (
            (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
            OR (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL))) AS nt
        FROM l GROUP BY column_name),
    names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}')" for c in _SURVEY_COLUMNS) + """) v(column_name))
    SELECT names.column_name, CASE WHEN coalesce(nb, 0) = 0 THEN 'boolean' WHEN nd = 0 THEN 'double'
        WHEN nt = 0 THEN 'timestamp' ELSE 'string' END AS inferred_type
    FROM names LEFT JOIN f USING (column_name)"""
BODIES.update(STANDALONE_BODIES)

BODIES.update({
    "screening_funnel_report": """, t AS (SELECT * FROM screen),
        steps AS (SELECT * FROM (VALUES (1, 'is_reg_2020'), (2, 'is_intervention'), (3, 'is_not_withdrawn'),
            (4, 'is_rcd_cutoff_1'), (5, 'is_clinical_trial_manual'), (6, 'is_covid_manual'),
            (7, 'is_not_withdrawn_manual'), (8, 'is_not_dupe')) v(step, name)),
        vals AS (
          SELECT 1 AS step, is_reg_2020 AS v FROM t
          UNION ALL SELECT 2, is_intervention FROM t WHERE is_reg_2020
          UNION ALL SELECT 3, is_not_withdrawn FROM t WHERE is_reg_2020 AND is_intervention
          UNION ALL SELECT 4, is_rcd_cutoff_1 FROM t WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn
          UNION ALL SELECT 5, is_clinical_trial_manual FROM t WHERE is_reg_2020 AND is_intervention
            AND is_not_withdrawn AND is_rcd_cutoff_1
          UNION ALL SELECT 6, is_covid_manual FROM t WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn
            AND is_rcd_cutoff_1 AND is_clinical_trial_manual
          UNION ALL SELECT 7, is_not_withdrawn_manual FROM t WHERE is_reg_2020 AND is_intervention
            AND is_not_withdrawn AND is_rcd_cutoff_1 AND is_clinical_trial_manual AND is_covid_manual
          UNION ALL SELECT 8, is_not_dupe FROM t WHERE is_reg_2020 AND is_intervention AND is_not_withdrawn
            AND is_rcd_cutoff_1 AND is_clinical_trial_manual AND is_covid_manual AND is_not_withdrawn_manual)
        SELECT s.step, s.name, count(*) FILTER (WHERE v) AS n_passed, count(*) FILTER (WHERE NOT v) AS n_excluded,
          count(*) FILTER (WHERE v IS NULL AND vals.step IS NOT NULL) AS n_unknown
        FROM steps s LEFT JOIN vals ON vals.step = s.step GROUP BY s.step, s.name""",
    "cross_registration_exclusion_counts": """, xr AS (SELECT * FROM dregs WHERE id IN (SELECT id FROM flags
            WHERE is_eligible_study IS TRUE AND is_rcd_cutoff_1 IS FALSE) AND n_trn > 1)
        SELECT count(*) AS n_rows, count(DISTINCT id) AS n_trials FROM xr""",
    "unexplained_excluded_results": f""", r AS (SELECT d.*, f.rcd_auto, coalesce(d.id IN (SELECT id FROM cohort), false) AS inc
            FROM dresults d LEFT JOIN flags f ON f.id = d.id)
        SELECT id, {_RESULT_COLS} FROM r WHERE {_MAIN.format(c='pub_type')}
          AND NOT coalesce(inc AND date_publication <= DATE '2020-08-15' AND {_MAIN.format(c='pub_type')}, false)
          AND trn <> 'no TRN found' AND rcd_auto IS NOT NULL AND rcd_auto <= DATE '2020-06-30'
          AND date_publication IS NOT NULL AND date_publication <= DATE '2020-08-15'""",
    "duplicate_clusters_transitive": """, e AS (SELECT r.id, r.trn FROM regs r JOIN shared s ON s.trn = r.trn),
        pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b ON a.trn = b.trn),
        reach AS (
          WITH RECURSIVE walk(src, dst) USING KEY (src, dst) AS (
            SELECT a, b FROM pairs
            UNION SELECT w.src, p.b FROM walk w JOIN pairs p ON p.a = w.dst)
          SELECT src, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM walk GROUP BY src),
        m AS (SELECT r.src AS id, r.cluster_id, r.cluster_size, f.trialid FROM reach r JOIN flags f ON f.id = r.src),
        p AS (SELECT cluster_id, arg_min(id, (""" + _pref("""(""" + _registry("trialid") + """)""") + """, id))
            AS primary_id FROM m GROUP BY cluster_id)
        SELECT m.id, m.cluster_id, m.cluster_size, p.primary_id, m.id = p.primary_id AS is_primary
        FROM m JOIN p USING (cluster_id) WHERE m.cluster_size >= 2""",
})

BODIES.update({
    "time_to_publication_by_phase": """, s AS (SELECT f.phase, t.time_publication_any AS time,
            t.publication_any AS event FROM ttp t JOIN cohort_full f ON f.id = t.id
            WHERE t.time_publication_any IS NOT NULL AND t.time_publication_any >= 0),
        a AS (SELECT phase, time, count(*) FILTER (WHERE event) AS n_event, count(*) AS n_at FROM s GROUP BY ALL),
        b AS (SELECT *, sum(n_at) OVER (PARTITION BY phase ORDER BY time DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk FROM a)
        SELECT phase, CAST(time AS INTEGER) AS time, n_risk::BIGINT AS n_risk, n_event::BIGINT AS n_event,
          product(1.0 - n_event::DOUBLE / n_risk) OVER (PARTITION BY phase ORDER BY time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surv FROM b""",
    "registry_reporting_rates_by_country": """, r AS (SELECT d.registry,
            CASE WHEN contains(f.countries, ',') THEN 'Multinational' ELSE f.countries END AS country_group,
            d.id IN (SELECT id FROM included) AS hit FROM dregs d JOIN cohort_full f ON f.id = d.id)
        SELECT registry, country_group, count(*) AS n_reg, count(*) FILTER (WHERE hit) AS n_results,
          (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS prop_results FROM r GROUP BY ALL""",
})

STANDALONE_BODIES["survey_clean_headers"] = """WITH h AS (SELECT DISTINCT * FROM search_responses
        WHERE start_date = 'Start Date'),
    cols AS (SELECT * FROM (VALUES """ + ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(_SURVEY_COLUMNS)) + """)
        v(position, column_name)),
    l AS (UNPIVOT h ON COLUMNS(*) INTO NAME column_name VALUE display),
    b AS (SELECT cols.position, cols.column_name, l.display,
        coalesce(nullif(regexp_replace(regexp_replace(lower(l.display), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'),
                        ''), 'x') AS base FROM cols JOIN l USING (column_name))
    SELECT CAST(position AS INTEGER) AS position, column_name, display,
      CASE WHEN row_number() OVER (PARTITION BY base ORDER BY position) = 1 THEN base
           ELSE base || '_' || row_number() OVER (PARTITION BY base ORDER BY position) END AS clean_name
    FROM b"""
BODIES.update(STANDALONE_BODIES)

BODIES["publication_rate_by_search_engine"] = """SELECT search_engine, count(*) AS n_results,
        count(DISTINCT id) AS n_trials, count(*)::DOUBLE / (SELECT count(*) FROM included) AS share_results,
        count(DISTINCT id)::DOUBLE / (SELECT count(DISTINCT id) FROM included) AS share_trials
        FROM included GROUP BY search_engine"""

BODIES["recovered_verified_results"] = f""", v AS (SELECT row_number() OVER () AS n, *, {_canon('trn_1')} AS c1, {_canon('trn_2')} AS c2
        FROM verified_results WHERE (trn_1 IS NOT NULL OR trn_2 IS NOT NULL)
          AND NOT EXISTS (SELECT 1 FROM newest m WHERE m.doi = verified_results.doi)
          AND NOT EXISTS (SELECT 1 FROM newest m WHERE m.pmid = verified_results.pmid)),
    hit AS (SELECT v.n, d.id, v.trn_1 AS trn, 1 AS k FROM v JOIN dregs d ON d.trn = v.c1
        UNION ALL SELECT v.n, d.id, v.trn_2, 2 FROM v JOIN dregs d ON d.trn = v.c2),
    best AS (SELECT n, id, arg_min(trn, k) AS trn FROM hit GROUP BY n, id)
    SELECT b.id, CASE WHEN b.id IS NULL THEN coalesce(v.trn_1, v.trn_2) ELSE b.trn END AS trn, v.doi, v.pmid, v.pub_type,
      CASE WHEN regexp_full_match(date_publication, '202[01]-[0-9]{{2}}') THEN TRY_CAST(date_publication || '-01' AS DATE)
           WHEN regexp_full_match(date_publication, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date_publication AS DATE)
      END AS date_publication, v.date_completion FROM v LEFT JOIN best b ON b.n = v.n"""

# Queries whose body uses only the raw tables: they run without the prelude.
STANDALONE = {"unmatched_registry_scrapes", "manual_trials_outside_ictrp", "search_period", "searcher_workload",
              *STANDALONE_BODIES}


def oracle_queries() -> dict[str, str]:
    """Complete DuckDB SQL per query name."""
    out = {}
    for name, body in BODIES.items():
        if name in STANDALONE:
            out[name] = body
        elif body.lstrip().startswith(","):
            out[name] = PRELUDE + body
        else:
            out[name] = PRELUDE + "\n" + body
    return out
