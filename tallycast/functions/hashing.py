"""Row-level hashes and fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nvl,
    octet_length,
    sha2,
    substring,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tallycast.functions.columns import column_named

# Schema checks compare column names, so naming the algorithm here rejects tables fingerprinted with a different one.
FINGERPRINT = "_sha256_prefix"

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a fast 64-bit hash of ``columns``, for estimates only.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed too.
    """
    values = [column_named(name) for name in sorted(columns)]
    return xxhash64(*values, *(value.isNull() for value in values))


def fingerprint(schema: StructType) -> Column:
    """Compute the first 128 bits of a row's SHA-256 over the columns in ``schema``, regardless of column order.

    Each value is length-prefixed, so different rows never produce the same hash input. Reports are untrusted free
    text, so a cryptographic hash is used to prevent crafted collisions.
    """
    values = [
        _to_canonical_string(field)
        for field in sorted(schema, key=lambda field: field.name)
    ]
    parts = (
        part
        for value in values
        for part in (nvl(octet_length(value), lit(-1)).cast("string"), value)
    )
    return unhex(substring(sha2(concat_ws(",", *parts), 256), 1, 32))


def _to_canonical_string(field: StructField) -> Column:
    """Serialize a column to session-independent strings that are equal if and only if the values are equal."""
    value = column_named(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return to_json(
            value,
            _MICROSECOND_TIMESTAMP_OPTIONS
            | {"timeZone": "UTC", "ignoreNullFields": "false"},
        )
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, FloatType | DoubleType):
        value = value + 0.0  # Normalize -0.0 to 0.0.
    return value.cast("string")
