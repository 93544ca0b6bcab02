"""CSV record parsing, either strict (RFC 4180) or lenient enough for the output of most CSV writers.

Spark's CSV reader silently repairs malformed quoting and requires the same column order in all files.
These expressions detect malformed lines and leave field selection to the caller.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Tokens treated as null when they match an entire field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"|[^",]*+'
_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def _lenient_field_pattern(separator: str) -> str:
    """Return a regex for one captured field and its separator. Only a leading quote is special, and it must be closed."""
    escaped_separator = rf"\x{{{ord(separator):x}}}"
    return rf'((?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_separator}]*+){escaped_separator}'


def _unquote_leniently(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def has_unclosed_quote(line: Column, separator: str = ",") -> Column:
    """Return whether a record's first line ends inside a quoted field. Only a field's first character can open a quote."""
    return line.rlike(
        rf'^(?:{_lenient_field_pattern(separator)})*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def split_leniently(record: Column, separator: str = ",") -> Column:
    """Split a record with no unclosed quotes into fields. Text after a closing quote is appended to the field."""
    raw_fields = regexp_extract_all(
        concat(record, lit(separator)), lit(_lenient_field_pattern(separator)), 1
    )
    unquoted = transform(raw_fields, _unquote_leniently)
    return when(record.contains('"'), unquoted).otherwise(
        split(record, re.escape(separator))
    )


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*MISSING_TOKENS), field)
