"""Parse raw facts and labels into typed columns. Malformed values never raise an error.

A *fact* is a row with an entity, an attribute and a valid timestamp; its value may be null. A *point* is a distinct
pair of entity and valid timestamp in the labels.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import all_not_null, as_column, block_filter_pushdown
from backglance.functions.parsing import parse_number, parse_text, parse_timestamp
from backglance.functions.times import timestamp_literal, format_timestamp

POINT_KEYS = ["entity", "label_time"]
SERIES_KEYS = ["entity", "attribute"]

# A fact's raw timestamp string. Filters on parsed timestamps cannot be pushed down, but valid ones sort as strings.
TIME_TEXT = "time_text"


def prepare_facts(raw_df: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Parse the first four string columns by position as entity, attribute, value and time.

    The result has ``entity``, ``attribute``, ``value``, ``value_num``, ``fact_time``, ``time_text`` and any extra
    columns. Invalid rows are kept: empty strings, non-numeric values and invalid timestamps parse to null. If
    ``attributes`` is given, only those attributes are kept, and the filter is pushed down to the file scan.
    """
    entity, attribute, value, time, *extra_cols = _validate_leading_text_columns(
        raw_df, "entity", "attribute", "value", "time"
    )
    if attributes:
        raw_df = raw_df.filter(attribute.isin(*attributes))
    return raw_df.select(
        parse_text(entity).alias("entity"),
        parse_text(attribute).alias("attribute"),
        parse_text(value).alias("value"),
        parse_number(value).alias("value_num"),
        parse_timestamp(time).alias("fact_time"),
        time.alias(TIME_TEXT),
        *extra_cols,
    )


def in_date_range(typed_df: DataFrame, start_date: date, end_date: date) -> Column:
    """Build a pushdown predicate for an inclusive date range. It is exact for facts, but invalid rows may match."""
    if TIME_TEXT in typed_df.columns:
        return F.col(TIME_TEXT).between(
            f"{start_date} 00:00:00", f"{end_date} 23:59:59"
        )
    start = datetime.combine(start_date, datetime.min.time())
    end = datetime.combine(end_date, datetime.max.time())
    return F.col("fact_time").between(timestamp_literal(start), timestamp_literal(end))


def is_valid_fact() -> Column:
    return all_not_null("entity", "attribute", "fact_time")


def filter_valid_facts(typed_df: DataFrame) -> DataFrame:
    """Keep only the typed rows that are valid facts."""
    return block_filter_pushdown(typed_df.drop(TIME_TEXT), "fact_time").filter(
        is_valid_fact()
    )


def fact_number() -> Column:
    """Return ``value_num`` for valid facts and null for other rows."""
    return F.when(is_valid_fact(), F.col("value_num"))


def rejected_facts(raw_df: DataFrame) -> DataFrame:
    """Return the invalid raw rows unchanged, with a rejection ``reason`` column added."""
    entity, attribute, _, time, *_ = _validate_leading_text_columns(
        raw_df, "entity", "attribute", "value", "time"
    )
    reason = (
        F.when(parse_text(entity).isNull(), "no_entity")
        .when(parse_text(attribute).isNull(), "no_attribute")
        .when(parse_timestamp(time).isNull(), "bad_time")
    )
    return raw_df.withColumn("reason", reason).dropna(subset="reason")


def parse_labels(raw_df: DataFrame) -> DataFrame:
    """Parse the first two string columns as entity and time.

    The result has ``entity``, any extra columns, ``rawtime`` and ``label_time``.
    """
    entity, time, *_ = _validate_leading_text_columns(raw_df, "entity", "time")
    extra_cols = (
        (
            parse_text(as_column(name)).alias(name)
            if dtype == "string"
            else as_column(name)
        )
        for name, dtype in raw_df.dtypes[2:]
    )
    time_cols = parse_text(time).alias("rawtime"), parse_timestamp(time).alias(
        "label_time"
    )
    return raw_df.select(parse_text(entity).alias("entity"), *extra_cols, *time_cols)


def prepare_labels(raw_df: DataFrame) -> DataFrame:
    """Parse labels and drop rows without an entity. Rows with an invalid timestamp are kept and get empty windows."""
    return parse_labels(raw_df).dropna(subset="entity")


def label_points(labels: DataFrame) -> DataFrame:
    """Return the distinct non-null (``entity``, ``label_time``) pairs."""
    return labels.select(*POINT_KEYS).dropna().distinct()


def label_outcomes(labels: DataFrame) -> DataFrame:
    """Aggregate labels to one row per point, with the maximum valid 0/1 ``outcome`` and the maximum ``loss``."""
    outcome = F.when(F.col("outcome") == "1", 1).when(F.col("outcome") == "0", 0)
    agg_exprs = F.max(outcome).alias("outcome"), F.max(
        parse_number(F.col("loss"))
    ).alias("loss")
    return labels.dropna(subset=POINT_KEYS).groupBy(*POINT_KEYS).agg(*agg_exprs)


def with_rawtime(df: DataFrame) -> DataFrame:
    """Replace ``label_time`` with a ``rawtime`` string in the labels' original format."""
    return df.withColumn(
        "label_time", format_timestamp("label_time")
    ).withColumnRenamed("label_time", "rawtime")


def _validate_leading_text_columns(raw_df: DataFrame, *fields: str) -> list[Column]:
    """Check that ``raw_df`` starts with one string column per expected field, and return all its columns."""
    if [dtype for _, dtype in raw_df.dtypes[: len(fields)]] != ["string"] * len(fields):
        raise TypeError(
            f"expected text columns for {', '.join(fields)} first, found {raw_df.schema.simpleString()}"
        )
    return [as_column(name) for name in raw_df.columns]
