"""Parse a column of CSV text into records and fields.

Spark's ``from_csv`` expects a single record and a fixed schema, but an upload is a whole file with
its own header. The patterns use possessive quantifiers, so they neither backtrack nor recurse on
long fields. A quote is special only at the start of a field, and backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
# A record cannot start at a leading byte-order mark, a line ending or the end of the text.
_RECORD_PATTERN = (
    rf"(?!\A{_BYTE_ORDER_MARK}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)


def split_records(text: Column) -> Column:
    """Split a file into an array of records, header first, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the header record of a file, or null if the file has no records."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, unquoted but not trimmed."""
    raw_fields = regexp_extract_all(
        _append_delimiter(record), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return regexp_count(_append_delimiter(record), lit(f"{_FIELD_PATTERN},"))


def _append_delimiter(record: Column) -> Column:
    return concat(record, lit(","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
