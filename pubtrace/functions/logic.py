"""Column expressions with R-style missing-value semantics.

Spark's ``when/otherwise`` sends a NULL condition to ``otherwise`` and ``isin`` returns
NULL for NULL input; the study's rules need a third branch and a never-NULL membership.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def if_else(cond: Column, yes, no, missing=None) -> Column:
    """Three-way conditional: TRUE -> ``yes``, FALSE -> ``no``, NULL -> ``missing``."""
    return F.when(cond, yes).when(~cond, no).otherwise(missing)


def in_list(col: Column, values: Iterable) -> Column:
    """Literal membership that is FALSE (not NULL) for a NULL input."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def contains_any(col: Column, needles: Iterable[str]) -> Column:
    """Case-sensitive substring test; NULL in, NULL out."""
    out = None
    for needle in needles:
        term = col.contains(needle)
        out = term if out is None else (out | term)
    return out


def lacks_all(col: Column, needles: Iterable[str]) -> Column:
    """TRUE when ``col`` contains none of ``needles``; NULL for NULL input."""
    return ~contains_any(col, needles)


def before(col: Column, date, inclusive: bool = False, null_as=None) -> Column:
    """``col < date`` (or ``<=``) with an optional value for NULL dates."""
    cmp = col <= F.lit(date) if inclusive else col < F.lit(date)
    return cmp if null_as is None else F.coalesce(cmp, F.lit(null_as))


def all_true(*conds: Column) -> Column:
    """Three-valued AND of many conditions."""
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out
