"""Study parameters: dates, registry preference and publication routes.

These are defaults of the study's protocol, passed to the jobs as one frozen object so a
different protocol is a different ``StudyConfig``, not a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Registries in the order used to pick the primary record among duplicates; unlisted ones rank last.
REGISTRY_PREFERENCE = (
    "ClinicalTrials.gov", "EudraCT", "ISRCTN", "ANZCTR", "ChiCTR", "CRiS", "CTRI", "DRKS",
    "IRCT", "JapicCTI", "JMACCT", "jRCT", "LBCTR", "NTR", "PACTR", "ReBec", "REPEC", "RPCEC",
    "SLCTR", "TCTR", "UMIN-CTR",
)

# Publication types as recorded by the manual searches.
PUB_TYPES = (
    "full_results_journal_article", "full_results_preprint", "summary_results",
    "interim_results_journal_article", "interim_results_preprint", "interim_result", "other",
)
SEARCH_TYPES = ("trn", "results_check", "registry", "keywords")

# Publication routes of the time-to-event analysis: route name -> pub_type.
ROUTE_PUB_TYPES = {
    "article": "full_results_journal_article",
    "preprint": "full_results_preprint",
    "summary": "summary_results",
}
MAIN_ROUTES = ("any", "article", "preprint", "summary")


@dataclass(frozen=True)
class StudyConfig:
    """Protocol dates, registry preference and category thresholds of one study."""

    registered_from: dt.date = dt.date(2020, 1, 1)      # is_reg_2020: registered on or after
    completed_before: dt.date = dt.date(2020, 7, 1)     # is_rcd_cutoff_1: completed strictly before
    completed_by: dt.date = dt.date(2020, 6, 30)        # same cutoff, inclusive form
    publication_cutoff: dt.date = dt.date(2020, 8, 15)  # per-protocol follow-up end
    followup_cutoff: dt.date = dt.date(2020, 10, 1)     # extended follow-up end
    registry_preference: tuple = field(default=REGISTRY_PREFERENCE)
    risk_table_step: int = 30
    country_lump_min: int = 5
    registry_lump_min: int = 3


DEFAULT_CONFIG = StudyConfig()
