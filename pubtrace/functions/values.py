"""Value parsing and formatting expressions: lenient numbers and dates, labels and lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
YEAR_MONTH_RE = r"^202[01]-[0-9]{2}$"


def parse_decimal(text: Column) -> Column:
    """The trimmed text as a double when it is one plain decimal number ('120', '80.0'), else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_RE), trimmed.try_cast("double"))


def parse_number(text: Column) -> Column:
    """A decimal number with optional sign and exponent, else NULL."""
    return F.when(text.rlike(NUMBER_RE), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """A calendar-valid ``YYYY-MM-DD`` date, else NULL."""
    return F.when(text.rlike(ISO_DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_iso_timestamp(text: Column) -> Column:
    """A calendar-valid ``YYYY-MM-DD HH:MM:SS`` time (session time zone), else NULL."""
    return F.when(text.rlike(ISO_TIMESTAMP_RE),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def complete_partial_date(text: Column) -> Column:
    """Publication dates known to the month ('2020-07') become day 1; full ISO dates are parsed."""
    return F.when(text.rlike(YEAR_MONTH_RE), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd")) \
        .otherwise(parse_iso_date(text))


def percent_label(numerator: Column, denominator: Column) -> Column:
    """'12.5% (3/24)': the share with one decimal (halves to even), then the counts."""
    pct = F.bround(F.try_divide(numerator * F.lit(100.0), denominator), 1)
    return F.format_string("%.1f%% (%d/%d)", pct, numerator, denominator)


def join_values(values: Column) -> Column:
    """Fold an array of strings into 'a, b and c' ('a and b' for two, 'a' for one, '' for none)."""
    n = F.size(values)
    head = F.array_join(F.slice(values, 1, F.greatest(n - 1, F.lit(1))), ", ")
    return (F.when(n <= 0, F.lit(""))
            .when(n == 1, F.element_at(values, 1))
            .otherwise(F.concat(head, F.lit(" and "), F.element_at(values, -1))))


def snake_case(text: Column) -> Column:
    """Lower-case, runs of characters other than a-z and 0-9 to one '_', no edge '_', empty -> 'x'."""
    cleaned = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return F.when(cleaned == "", F.lit("x")).otherwise(cleaned)
