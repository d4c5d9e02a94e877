"""Parsing and validation of raw lines from input files.

Both validators take rows with ``feed`` (the file format) and ``line``, preserve every row and column, and add the
parsed fields and a ``verdict``: the first failed check, or ``ok``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown
from backglance.functions.parsing import (
    parse_date_as_timestamp,
    parse_number,
    parse_text,
    parse_timestamp,
    is_blank,
    split_fields,
)

OK = "ok"


def is_ok() -> Column:
    return F.col("verdict") == OK


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read text files as one row per line, with the source path in ``file``."""
    file_path = F.col("_metadata.file_path").alias("file")
    return spark.read.text(path).select(
        file_path, F.lit(feed).alias("feed"), F.col("value").alias("line")
    )


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as text files to a new directory."""
    df.select(F.coalesce(column, F.lit(""))).write.text(path)


def check_fact_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate fact lines.

    Feed ``pipe`` is ``entity|attribute|value|time``; feed ``comma`` is the archive format, which uses dates.
    """
    feed, line, rawtime = map(F.col, ("feed", "line", "rawtime"))
    fields = F.when(feed == "pipe", split_fields(line, "|")).when(
        feed == "comma", split_fields(line, ",")
    )
    typed_columns = {
        "value_num": parse_number(F.col("value")),
        "fact_time": F.when(
            feed == "comma", parse_date_as_timestamp(rawtime)
        ).otherwise(parse_timestamp(rawtime)),
    }
    verdict = (
        _unparseable_line_verdict("pipe", "comma")
        .when(
            F.slice("fields", 1, 4) == F.lit(["entity", "attribute", "value", "time"]),
            "header",
        )
        .when(F.size("fields") < 4, "short")
        .when(F.isnull("entity"), "no_entity")
        .when(F.isnull("attribute"), "no_attribute")
        .when(F.isnull("fact_time"), "bad_time")
        .otherwise(OK)
    )
    parsed_df = _with_fields(
        lines_df, fields, "entity", "attribute", "value", "rawtime"
    )
    return (
        parsed_df.withColumns(typed_columns)
        .withColumn("verdict", verdict)
        .drop("fields")
    )


def check_label_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate label lines.

    Feed ``pipe`` is ``entity|time`` followed by any number of ``extras``; feed ``colon`` is unquoted ``entity:time``.
    """
    feed, line, rawtime = map(F.col, ("feed", "line", "rawtime"))
    fields = F.when(feed == "pipe", split_fields(line, "|")).when(
        feed == "colon", F.split(line, ":", 2)
    )
    typed_columns = {
        "label_time": parse_timestamp(rawtime),
        "extras": F.transform(
            F.filter("fields", lambda _, index: index >= 2), parse_text
        ),
    }
    is_header = F.when(feed == "colon", line == "id").otherwise(
        (F.col("entity") == "entity") & (rawtime == "time")
    )
    verdict = (
        _unparseable_line_verdict("pipe", "colon")
        .when(is_header, "header")
        .when(F.size("fields") < 2, "short")
        .when(F.isnull("entity"), "no_entity")
        .when(F.isnull("label_time"), "bad_time")
        .otherwise(OK)
    )
    parsed_df = _with_fields(lines_df, fields, "entity", "rawtime")
    return (
        parsed_df.withColumns(typed_columns)
        .withColumn("verdict", verdict)
        .drop("fields")
    )


def _unparseable_line_verdict(*known_feeds: str) -> Column:
    """Build the verdict expression for lines that cannot be split. Callers can chain more ``when`` clauses."""
    return (
        F.when(~F.col("feed").isin(*known_feeds), "unknown_feed")
        .when(is_blank(F.col("line")), "blank")
        .when(F.isnull("fields"), "bad_quote")
    )


def _with_fields(lines_df: DataFrame, fields: Column, *field_names: str) -> DataFrame:
    split_df = block_filter_pushdown(lines_df.withColumn("fields", fields), "fields")
    return split_df.withColumns(
        {
            name: parse_text(F.get("fields", index))
            for index, name in enumerate(field_names)
        }
    )
