"""Strict parsers for raw text. They return null on invalid input, regardless of time zone or ANSI mode.

Spark's casts are too lenient for fact feeds (``12d``, ``NaN`` and ``2023-7-4`` are all accepted), so each parser
validates the format first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from backglance.functions.columns import is_finite

# Possessive quantifiers reject long invalid strings without backtracking.
NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
INTEGER_PATTERN = r" *+[+-]?+[0-9]++ *+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Prefix for URL-encoded fields that quoting cannot represent. It is unambiguous because it is otherwise malformed.
ENCODED_FIELD = '""%'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Check whether the line is null, empty or only spaces."""
    return line.isNull() | (F.trim(line) == "")


def parse_text(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double. Sign, decimal point, exponent and surrounding spaces are optional."""
    number = text.try_cast("double")
    return F.when(matches_pattern(text, NUMBER_PATTERN) & is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return F.when(matches_pattern(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_as_timestamp(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format as a ``timestamp_ntz`` at midnight."""
    return F.when(matches_pattern(text, DATE_PATTERN), text.try_cast("timestamp_ntz"))


def split_fields(line: Column, delimiter: str, decode: bool = False) -> Column:
    """Split a line into an array of fields, or return null if its quoting is malformed.

    A field that starts with a double quote must end at the next one. It may contain delimiters, and both quotes are
    stripped. Other quotes and all backslashes are literal, and whitespace is preserved. With ``decode``, a field
    may also be ``ENCODED_FIELD`` followed by a URL-encoded value.
    """

    def parse_field(field: Column) -> Column:
        decoded = F.try_url_decode(F.substr(field, F.lit(len(ENCODED_FIELD) + 1)))
        unquoted = F.when(field.startswith('"'), F.btrim(field, F.lit('"'))).otherwise(
            field
        )
        return F.when(field.startswith(ENCODED_FIELD), decoded).otherwise(unquoted)

    sep_pattern = re.escape(delimiter)
    encoded_pattern = rf"{ENCODED_FIELD}[\w.*+%-]++|" if decode else ""
    field_pattern = rf'({encoded_pattern}"[^"]*+"|(?!")[^{sep_pattern}]*+)'
    has_valid_quoting = matches_pattern(
        line, f"{field_pattern}(?:{sep_pattern}{field_pattern})*+"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(field_pattern + sep_pattern), 1
    )
    return F.when(~line.contains('"'), F.split(line, sep_pattern)).when(
        has_valid_quoting, F.transform(raw_fields, parse_field)
    )
