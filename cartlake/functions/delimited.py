"""Column expressions for parsing CSV text and casting its fields.

Fields are separated by commas and records by LF or CRLF. A double-quoted field may contain commas,
line breaks and doubled quotes; backslash is not an escape character. The patterns use possessive
quantifiers to avoid backtracking and recursion on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def records(text: Column) -> Column:
    """Split file contents into records, dropping blank lines and a leading byte-order mark."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf",({_QUOTED_PATTERN}[^,]*+)"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to its declared type, returning null if it is empty or invalid for that type.

    Strings keep their spaces and leading zeros, and ``5.0`` is accepted as the integer 5.
    """
    if data_type not in ("int", "double"):
        return F.when(field != "", field)
    number = F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
    return (
        number
        if data_type == "double"
        else F.when(number % 1 == 0, number.try_cast("int"))
    )
