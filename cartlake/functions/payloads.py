"""Serialize rows as JSON objects and parse potentially malformed payloads."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, VariantType

from cartlake.functions.logic import any_of
from cartlake.functions.numbers import is_finite
from cartlake.operators.frames import named

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def to_json_value(value: Column, data_type: str) -> Column:
    """Serialize a value of the given type as JSON, encoding infinite doubles as overflowing numbers."""
    json_array = F.to_json(F.array(value))
    text = F.substring(json_array, 2, F.length(json_array) - 2)
    return (
        F.regexp_replace(text, '"(-?)Infinity"', r"$1\1e999")
        if data_type == "double"
        else text
    )


def encode_infinities(text: Column, numeric_columns: Sequence[str]) -> Column:
    """Rewrite the given columns' infinite values in a JSON object as overflowing numbers.

    JSON has no infinity, so Spark writes it as a string, which readers reject for a numeric field.
    """
    any_infinite = any_of(~is_finite(named(name)) for name in numeric_columns)
    field_pattern = (
        rf'("(?:{"|".join(map(re.escape, numeric_columns))})":)"(-?)Infinity"'
    )
    return F.when(
        any_infinite, F.regexp_replace(text, field_pattern, r"$1$2\1e999")
    ).otherwise(text)


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse exactly one well-formed JSON object into ``schema`` plus a sentinel field; otherwise null.

    On its own, ``from_json`` ignores anything after the first value and cannot distinguish ``{}`` from
    malformed input. The text is therefore parsed as the first element of a two-element array. The
    second is a sentinel holding a hash of the text, which input that closes the array early cannot forge.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    extended_schema = StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])

    def extract_payload(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & (F.get(elements, 1)[_SENTINEL_FIELD] == checksum),
            elements[0],
        )

    # Bind the parsed array to a lambda variable so that it is not parsed again for each reference.
    return F.transform(
        F.array(F.from_json(wrapped, ArrayType(extended_schema), _STRICT_JSON_OPTIONS)),
        extract_payload,
    )[0]


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one well-formed JSON object.

    A type mismatch nulls only the affected field.
    """
    return F.transform(
        F.array(_parse_with_sentinel(text, schema)),
        lambda parsed: parsed.dropFields(_SENTINEL_FIELD),
    )[0]


def is_object(text: Column) -> Column:
    """Check whether the text is a well-formed JSON object."""
    return _parse_with_sentinel(text, StructType()).isNotNull()


def validate_string_field(text: Column, field_name: str, parsed: Column) -> Column:
    """Return a parsed string field if its JSON value is a string or an integer, otherwise null.

    Spark coerces any JSON value to text for a string field. The rare values that could have been a
    decimal, an overflowing number, a boolean, an array or an object are reparsed to check their type.
    """
    is_ambiguous = (
        parsed.startswith("{")
        | parsed.startswith("[")
        | parsed.isin("true", "false")
        | parsed.contains("Infinity")
        | (parsed.contains(".") & parsed.rlike(r"\A-?\d+\.\d"))
    )
    variant_schema = StructType([StructField(field_name, VariantType())])
    actual_type = F.schema_of_variant(F.from_json(text, variant_schema)[field_name])
    return F.when(is_ambiguous, F.when(actual_type == "STRING", parsed)).otherwise(
        parsed
    )
