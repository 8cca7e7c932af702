"""Registration-number rules: canonical forms, join keys and the registry a number belongs to.

All rules are whole-column expressions, so classifying a billion numbers is one projection
inside whole-stage codegen rather than a per-row library call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubtrace.config import REGISTRY_PREFERENCE

# Registry of a registration number, by the number's whole-value shape (first match wins).
REGISTRY_SHAPES = (
    ("ClinicalTrials.gov", r"^NCT[0-9]{8}\z"),
    ("EudraCT", r"^(EUCTR)?20[0-9]{2}-[0-9]{6}-[0-9]{2}(-[A-Z]{2})?\z"),
    ("ChiCTR", r"^ChiCTR[0-9]{10}\z"),
    ("IRCT", r"^IRCT[0-9]+N[0-9]+\z"),
    ("ISRCTN", r"^ISRCTN[0-9]{8}\z"),
    ("CTRI", r"^CTRI/[0-9]{4}/[0-9]{2}/[0-9]{6}\z"),
    ("DRKS", r"^DRKS[0-9]{8}\z"),
    ("UMIN-CTR", r"^JPRN-UMIN[0-9]{9}\z"),
    ("ANZCTR", r"^ACTRN[0-9]{14}\z"),
    ("CRiS", r"^KCT[0-9]{7}\z"),
    ("ReBec", r"^RBR-[A-Za-z0-9]{6}\z"),
    ("NTR", r"^NL[0-9]{4,5}\z"),
)


def registry_of(trn: Column) -> Column:
    """Name of the registry whose number shape ``trn`` has; NULL when none fits."""
    out = None
    for registry, pattern in REGISTRY_SHAPES:
        out = (F.when(trn.rlike(pattern), F.lit(registry)) if out is None
               else out.when(trn.rlike(pattern), F.lit(registry)))
    return out


def registry_rank(registry: Column, preference=REGISTRY_PREFERENCE) -> Column:
    """1-based position in the preference list; unlisted and NULL registries rank after all."""
    pos = F.array_position(F.array(*[F.lit(r) for r in preference]), registry)
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(len(preference) + 1)).cast("int")


def trial_join_key(trialid: Column) -> Column:
    """Key that platform EU numbers share with scraped registry pages.

    ``EUCTR2020-012345-67-DE`` becomes ``2020-012345-67``: the ``EUCTR`` prefix and a final
    dash plus two letters are cut; without such a suffix nothing more is cut. Other numbers
    are unchanged.
    """
    bare = F.regexp_replace(F.regexp_replace(trialid, r"^EUCTR", ""), r"-[A-Za-z]{2}$", "")
    return F.when(trialid.startswith("EUCTR20"), bare).otherwise(trialid)


def canonical_registration(trn: Column) -> Column:
    """Storage form of a registration number from the primary id or a manual slot.

    An ``EUCTR20...`` number loses its first dash plus two capital letters (the country
    suffix); a bare EU number (``20...``) gets the ``EUCTR`` prefix.
    """
    no_suffix = F.when(trn.startswith("EUCTR20"),
                       F.regexp_replace(trn, r"^(.*?)-[A-Z]{2}", "$1")).otherwise(trn)
    return F.when(no_suffix.startswith("20"), F.concat(F.lit("EUCTR"), no_suffix)).otherwise(no_suffix)
