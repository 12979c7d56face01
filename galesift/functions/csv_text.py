"""Parse fields, timestamps and numbers from CSV lines.

Each park's file has its own header, but Spark's CSV reader applies one schema to all files. Lines are
therefore split into arrays, and each file's header maps column names to positions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from galesift.functions.numeric import finite_or_null

# A quoted section ends at its closing quote, or at the end of a truncated line.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?[^,]*+)"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
)
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
# Numbers in this format cannot overflow, so no second cast is needed to check that they are finite.
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,300}+\.[0-9]*+\z"


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def strip_trailing_cr(line: Column) -> Column:
    """Strip the carriage return left by splitting CRLF-terminated lines on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting them but not trimming whitespace."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def quote_field(field: Column) -> Column:
    """Quote and escape a field as needed so that it round-trips through `split_fields`."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(
        field.contains('"') | field.contains(",") | field.contains("\r"), quoted
    ).otherwise(field)


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or an empty string if it is missing."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def parse_timestamp(field: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` with a space or T separator. Return null for any other input."""
    text = F.trim(field)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_with_format(field: Column, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern with English names. Return null if it does not match.

    Only timezone-aware timestamps can be parsed without raising errors, so the text is read as UTC, which has no DST gaps.
    """
    utc_ts = F.try_to_timestamp(
        F.concat(F.trim(field), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    naive_ts = F.timestamp_add(
        "MICROSECOND", F.unix_micros(utc_ts), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return F.when(F.trim(field).rlike(datetime_format_to_regex(pattern)), naive_ts)


def datetime_format_to_regex(pattern: str) -> str:
    """Build a prefilter regex that matches all timestamps in a datetime pattern and rejects most other formats.

    Spark throws and catches an exception for each unparseable value, which is far more expensive than this check.
    """

    def token_to_regex(match: re.Match) -> str:
        token = match[0]
        if re.fullmatch(r"([MdHhKkms])\1?", token):
            return "[+-]?[0-9]{1,19}" if len(token) == 1 else "[0-9]{1,2}"
        if token[0] in "yS":
            return "[+-]?[0-9]{0,19}"
        return re.escape(token) if token in " /-:.," else ".*"

    if "[" in pattern:
        return ""
    regex = re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern, flags=re.DOTALL)
    return r"(?s)\A" + re.sub(r"(\.\*)+", ".*", regex) + r"\z"


def parse_number(field: Column) -> Column:
    """Parse a decimal number with an optional exponent. Return null for any other input."""
    text = F.trim(field)
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(number)
    )
