"""Delimited fact and label files: one record per line, parsed by ``functions.parsing.split_fields``.

Quoting cannot represent a field with a line break, a leading double quote, or both a pipe and a double quote. Such
fields are URL-encoded and prefixed with ``""%``. No correctly quoted field starts with this prefix, so any string
round-trips, files remain splittable, and externally produced files are not misinterpreted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.columns import as_column, block_filter_pushdown
from backglance.functions.parsing import ENCODED_FIELD, parse_text, split_fields

DELIMITER = "|"
FACT_FIELDS = ("entity", "attribute", "value", "rawtime")


def read_fact_files(
    spark: SparkSession, path: str, delimiter: str = DELIMITER, header: bool = False
) -> DataFrame:
    """Read fact files as four string columns. All four are null for a line with malformed quoting.

    If ``header`` is False, any header line is read as data, but has no valid timestamp and so is never a valid fact.
    """
    records, _ = _read_records(spark, path, delimiter, header)
    return _fields_to_columns(records, FACT_FIELDS)


def read_label_files(
    spark: SparkSession,
    path: str,
    delimiter: str = DELIMITER,
    header: bool = False,
    least_fields: int = 2,
) -> DataFrame:
    """Read label files as string columns, named ``_c0``, ``_c1``... by default.

    The column count is that of the widest line, with a minimum of ``least_fields``.
    """
    records, names = _read_records(spark, path, delimiter, header)
    n_columns = max(
        records.agg(F.max(F.array_size("fields"))).first()[0] or 0,
        len(names),
        least_fields,
        2,
    )
    names_by_index = dict(enumerate(names))
    return _fields_to_columns(
        records,
        [names_by_index.get(index) or f"_c{index}" for index in range(n_columns)],
    )


def write_delimited(df: DataFrame, path: str) -> None:
    """Write string columns to a new directory as headerless pipe-delimited files."""
    df.select(
        F.concat_ws(DELIMITER, *(_encode_field(as_column(name)) for name in df.columns))
    ).write.text(path)


def quote_if_needed(text: Column) -> Column:
    return F.when(
        text.contains(DELIMITER), F.concat(F.lit('"'), text, F.lit('"'))
    ).otherwise(text)


def _encode_field(text: Column) -> Column:
    # Encode a leading byte order mark, because readers strip it at the start of a file.
    has_unsafe_prefix = text.startswith('"') | text.startswith("﻿")
    is_unquotable = (
        text.contains("\n")
        | text.contains("\r")
        | (text.contains(DELIMITER) & text.contains('"'))
    )
    encoded = F.concat(F.lit(ENCODED_FIELD), F.url_encode(text))
    return (
        F.when(text.isNull(), "")
        .when(has_unsafe_prefix | is_unquotable, encoded)
        .otherwise(quote_if_needed(text))
    )


def _read_records(
    spark: SparkSession, path: str, delimiter: str, header: bool
) -> tuple[DataFrame, list[str]]:
    """Return the non-empty lines split into ``fields``, and the header's column names.

    If ``header`` is True, all lines identical to the first are dropped.
    """
    lines = spark.read.text(path).filter(F.col("value") != "")
    records = lines.select(
        "value", split_fields(F.col("value"), delimiter, decode=True).alias("fields")
    )
    header_row = records.first() if header else None
    return (
        (records, [])
        if header_row is None
        else (
            records.filter(F.col("value") != header_row.value),
            header_row.fields or [],
        )
    )


def _fields_to_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    fields_df = block_filter_pushdown(records.select("fields"), "fields")
    return fields_df.select(
        *(
            parse_text(F.get("fields", index)).alias(name)
            for index, name in enumerate(names)
        )
    )
