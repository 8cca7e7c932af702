"""Manual search survey export: response filtering, search period, workload, header and type cleanup.

The export is stored as text columns. Its first two records are not responses: a display
header (``Start Date``, ...) and JSON import tags (``{"ImportId": ...}``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.functions.values import NUMBER_RE, parse_iso_date, parse_iso_timestamp, parse_number, snake_case
from pubtrace.sources.csv import read_records

HEADER_START = "Start Date"
IMPORT_TAG_PREFIX = '{"ImportId"'
# Spellings accepted as booleans when inferring column types.
BOOLEAN_SPELLINGS = ("TRUE", "FALSE", "True", "False", "true", "false", "T", "F")


def is_header_row() -> F.Column:
    """TRUE on the export's display-header row."""
    return F.coalesce(F.col("start_date") == HEADER_START, F.lit(False))


def is_import_tag_row() -> F.Column:
    """TRUE on the export's JSON import-tag row."""
    return F.coalesce(F.col("start_date").startswith(IMPORT_TAG_PREFIX), F.lit(False))


def responses(export: DataFrame) -> DataFrame:
    """Survey rows that are responses (neither the display header nor the import tags)."""
    return export.where(~is_header_row() & ~is_import_tag_row())


def completed(resp: DataFrame) -> DataFrame:
    """Finished responses at 100% progress; the status column does not matter."""
    finished = F.lower(F.trim(F.col("finished"))) == "true"
    return resp.where(finished & (parse_number(F.trim(F.col("progress"))) == 100))


def search_period(export: DataFrame) -> DataFrame:
    """First start, last end and number of completed searches (NULL times when there are none)."""
    done = completed(responses(export))
    return done.agg(
        F.min(parse_iso_timestamp(F.col("start_date"))).alias("search_start"),
        F.max(parse_iso_timestamp(F.col("end_date"))).alias("search_end"),
        F.count(F.lit(1)).alias("n_responses"))


def searched_numbers(export: DataFrame) -> DataFrame:
    """Distinct registration numbers (trimmed) with a completed search."""
    return completed(responses(export)).select(F.trim(F.col("trn")).alias("trn")).distinct()


def searcher_workload(export: DataFrame) -> DataFrame:
    """Per searcher: responses, finished searches, median duration, share of finished searches with results."""
    resp = responses(export)
    finished = F.col("finished") == "True"
    has_answer = finished & F.coalesce(F.col("results_found") != "", F.lit(False))
    return resp.groupBy("searcher").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(finished).alias("n_finished"),
        F.median(F.when(finished, parse_number(F.col("duration_in_seconds")))).alias("median_duration"),
        F.try_divide(F.count_if(has_answer & (F.col("results_found") == "Yes")).cast("double"),
                     F.count_if(has_answer).cast("double")).alias("p_found"))


def column_types(export: DataFrame) -> DataFrame:
    """Infer boolean, double, timestamp or string for each text column from its response values.

    Values are unpivoted to ``(column, value)`` and checked in one partial aggregation per column
    name; empty strings and NULLs are missing, and a column with no value at all is boolean.
    """
    cols = export.columns
    long = responses(export).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])))
    present = F.col("v").isNotNull() & (F.col("v") != "")
    fits_bool = F.col("v").isin(list(BOOLEAN_SPELLINGS))
    fits_double = F.col("v").rlike(NUMBER_RE)
    fits_time = parse_iso_timestamp(F.col("v")).isNotNull() | parse_iso_date(F.col("v")).isNotNull()
    stats = long.groupBy("column_name").agg(
        F.count_if(present & ~fits_bool).alias("_not_bool"),
        F.count_if(present & ~fits_double).alias("_not_double"),
        F.count_if(present & ~fits_time).alias("_not_time"))
    inferred = (F.when(F.col("_not_bool") == 0, F.lit("boolean"))
                .when(F.col("_not_double") == 0, F.lit("double"))
                .when(F.col("_not_time") == 0, F.lit("timestamp"))
                .otherwise(F.lit("string")))
    names = export.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce(inferred, F.lit("boolean")).alias("inferred_type"))


def clean_headers(export: DataFrame) -> DataFrame:
    """Unique snake_case names from the display-header row, in stored column order."""
    cols = export.columns
    header = export.where(is_header_row()).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("display"))
        for i, c in enumerate(cols)]))).distinct()
    # One row per stored column: a number that another column's own name ends in is passed over.
    rows = header.withColumn("base", snake_case(F.col("display"))).orderBy("position").collect()
    names = unique_names([r["base"] for r in rows])
    named = [(r["position"], r["column_name"], r["display"], name) for r, name in zip(rows, names, strict=True)]
    return export.sparkSession.createDataFrame(named, "position int, column_name string, display string, clean_name string")


def unique_names(names: list[str]) -> list[str]:
    """The names in order, a repeated one numbered from 2; numbers that another name ends in are passed over."""
    used: list[str] = []
    for base in names:
        name, n = base, 1
        while name in used or (n > 1 and name in names):
            n += 1
            name = f"{base}_{n}"
        used.append(name)
    return used


def daily_progress(resp: DataFrame) -> DataFrame:
    """Responses and finished searches per searcher and UTC start day."""
    day = F.to_date(parse_iso_timestamp(F.col("start_date")))
    return resp.groupBy("searcher", day.alias("start_day")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("finished") == "True").alias("n_finished"))


def typed(text: Column, kind: str) -> Column:
    """A survey answer as ``kind`` (boolean, double, timestamp or string); NULL when empty or of another form."""
    if kind == "boolean":
        return F.when(text.isin("TRUE", "True", "true", "T"), F.lit(True)).when(text.isin("FALSE", "False", "false", "F"), F.lit(False))
    if kind == "double":
        return parse_number(text)
    if kind == "timestamp":
        return F.coalesce(parse_iso_timestamp(text), parse_iso_date(text).cast("timestamp"))
    return F.when(text != "", text)


def apply_types(export: DataFrame) -> DataFrame:
    """Responses with snake_case column names and each column cast to its inferred type.

    The inferred types (one row per column) are the only thing brought to the driver.
    """
    kinds = {r["column_name"]: r["inferred_type"] for r in column_types(export).collect()}
    names = {r["column_name"]: r["clean_name"] for r in clean_headers(export).collect()}
    return responses(export).select(*[typed(F.col(c), kinds[c]).alias(names.get(c, c)) for c in export.columns])


# Types of the survey's columns by clean name; all others are text.
RESPONSE_TYPES = {"start_date": "timestamp", "end_date": "timestamp", "recorded_date": "timestamp", "progress": "double",
                  "duration_in_seconds": "double", "finished": "boolean"}


def responses_from_file(spark: SparkSession, path: str) -> DataFrame:
    """The typed responses of a raw survey file, unfinished ones and test runs included.

    By position: the first record holds column keys and is skipped, the second gives the names, the third holds
    import tags and is dropped. A value that is empty or reads ``NA`` is NULL, as is one that doesn't fit its type.
    A folder of part files is read in the order of their names. Raises when the leading records are missing.
    """
    records = read_records(spark, path)
    leading = records.orderBy("file", "n").limit(3).collect()
    if len(leading) < 3:
        raise ValueError(f"{path} has no survey header")
    header, last = leading[1]["fields"], leading[2]
    display = spark.createDataFrame(list(enumerate(header)), "i int, display string")
    names = unique_names([r[0] for r in display.orderBy("i").select(snake_case(F.coalesce("display", F.lit("")))).collect()])
    answers = records.where((F.col("file") > last["file"]) | ((F.col("file") == last["file"]) & (F.col("n") > last["n"])))
    answer = [F.nullif(F.get("fields", F.lit(i)), F.lit("NA")) for i in range(len(names))]
    return answers.select(*[typed(a, RESPONSE_TYPES.get(name, "string")).alias(name) for a, name in zip(answer, names, strict=True)])
