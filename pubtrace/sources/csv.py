"""The study's CSV exchange format: a header line, ``NA`` for missing values, ``TRUE``/``FALSE``, ISO dates.

A value is quoted where it holds a comma, a quote, a line break or edge space, or where it is empty or
reads ``NA``, so every text comes back exactly and a text ``NA`` differs from a missing value. Quotes
inside quoted values are doubled.

Files are read in blocks by many tasks, although values may hold line breaks: a line begins a record if
the number of quotes before it in its file is even. Each block counts its own quotes and records, and a
small table of one row per block supplies what came before.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubtrace.functions.values import snake_case
from pubtrace.operators.sequence import number_rows
from pubtrace.sources.files import move_parts, path_exists

MISSING = "NA"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_NEEDS_QUOTES = r'[,"\r\n]|^\s|\s\z|^\z|^NA\z'
_VALUE = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _written(field: T.StructField) -> Column:
    """The field's text in the file."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BooleanType):
        text = F.upper(c.cast("string"))
    elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, TIME_FORMAT)
    elif isinstance(field.dataType, T.StringType):
        text = _quoted(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(MISSING))


def _quoted(text: Column) -> Column:
    return F.when(text.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(text)


def record_text(schema: T.StructType) -> Column:
    """The line, or lines, that a row of ``schema`` takes in a file."""
    return F.concat_ws(",", *[_written(f) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed part files under ``path``, which must not exist yet.

    One part holds the header alone, so that a table without rows has its columns too.
    """
    header = ",".join(f.name if re.fullmatch(r"\w+", f.name) else '"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    line = record_text(df.schema)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    # Two partitions, since a union may merge a single one with a single one of the rows into one file.
    alone = df.sparkSession.range(0, 2, numPartitions=2).where("id = 0").select(F.lit(header).alias("value"))
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    staging = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}"
    lines.unionAll(alone).write.text(staging)
    move_parts(df.sparkSession, staging, path, ".txt", ".csv")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, n, fields)``: every record of the file or folder ``path`` as texts, numbered from 1 in its file.

    An unquoted ``NA`` is NULL. Blank lines are no records. Numbers follow the lines of a file, however many
    tasks read it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    block = ["file", "block"]
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    earlier_lines = Window.partitionBy(*block).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("quotes", quotes).withColumn("odd", F.coalesce(F.sum("quotes").over(earlier_lines), F.lit(0)) % 2)
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*block)
              .agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even_lines"), F.count_if(F.col("odd") == 1).alias("odd_lines"))
              .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier_blocks), F.lit(0)) % 2)
              .withColumn("records", F.when(F.col("inside") == 0, F.col("even_lines")).otherwise(F.col("odd_lines")))
              .select(*block, "inside", F.coalesce(F.sum("records").over(earlier_blocks), F.lit(0)).alias("before")))
    up_to_here = Window.partitionBy(*block).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    begins = (F.col("odd") == F.col("inside")).cast("long")
    numbered = lines.join(blocks, block).withColumn("n", F.col("before") + F.sum(begins).over(up_to_here))
    # A line is a whole record if it begins one and so does the next line. Only the others are put together, among
    # them a block's last line, whose record may go on in the next block.
    numbered = numbered.withColumn("whole", (begins == 1) & F.coalesce(F.lead(begins).over(Window.partitionBy(*block).orderBy("at")) == 1, F.lit(False)))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = numbered.where(~F.col("whole")).groupBy("file", "n").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
    records = numbered.where("whole").select("file", "n", F.col("value").alias("record")).unionAll(joined)
    # Files from other systems may begin with a byte order mark and end their lines with a carriage return.
    record = F.regexp_replace("record", r"\r\z", "")
    record = F.when((F.col("n") == 1) & record.startswith("\ufeff"), F.substring(record, F.lit(2), F.length(record))).otherwise(record)
    return records.select("file", "n", record.alias("record")).where("record <> ''").select("file", "n", F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(_VALUE), F.lit(1)), _plain).alias("fields"))


def _plain(value: Column) -> Column:
    """A value without its quotes; an unquoted ``NA`` is NULL."""
    inside = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
    return F.when(value.startswith('"'), inside).when(value != MISSING, value)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, missing: tuple[str, ...] = (),
             order: str | None = None) -> DataFrame:
    """The rows of headed CSV files with a declared schema, fields taken by position.

    Texts listed in ``missing`` become NULL, quoted or not; so does a value that doesn't fit its column's type.
    ``order`` names an added column that numbers the rows 1, 2, ... by file name and place in the file.
    """
    rows = read_records(spark, path).where("n > 1")
    if order:
        rows = number_rows(rows, ["file", "n"], name=order)
    return rows.select(*[_typed(F.get("fields", F.lit(i)), f.dataType, missing).alias(f.name) for i, f in enumerate(schema.fields)],
                       *([order] if order else []))


def _typed(text: Column, dtype: T.DataType, missing: tuple[str, ...]) -> Column:
    if missing:
        text = F.when(~text.isin(*missing), text)
    return text if isinstance(dtype, T.StringType) else text.try_cast(dtype)


def read_survey_export(spark: SparkSession, path: str, names=None) -> DataFrame:
    """A survey export as stored: every column text, named by the snake_case keys of its first record or by ``names``.

    The display header and the import tags that follow the keys stay in the data, as in the Parquet copy of
    the export; the survey jobs recognize and skip them. Missing values and ``NA`` are empty texts, as the
    export writes them.
    """
    records = read_records(spark, path)
    keys = names or [r["k"] for r in records.where("n = 1").select(F.posexplode(F.transform("fields", snake_case)).alias("i", "k"))
                     .distinct().orderBy("i").collect()]
    return records.where("n > 1").select(*[F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(k) for i, k in enumerate(keys)])
