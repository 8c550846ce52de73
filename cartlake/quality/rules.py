"""Value-level contract rules, expressed as conditions shared by validation and quarantine."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.contracts import Contract, Field

KEY_RULE = "primary_key_uniqueness"


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``broken`` is true for violating rows; ``fault`` completes the message "N rows ..."."""

    name: str
    broken: Column
    fault: str
    listed_field: Field | None = None


def is_disallowed_value(field: Field) -> Column:
    """Return a condition that is true for non-null values outside the field's allowed values."""
    return ~F.col(field.name).isin(*field.allowed)


def value_rules(contract: Contract, columns: Collection[str]) -> Iterator[Rule]:
    """Yield the not-null, range and allowed-value rules for ``columns``. NaN must already be converted to null."""
    for field in contract.fields:
        if field.name not in columns:
            continue
        name, value = field.name, F.col(field.name)
        if not field.nullable:
            yield Rule(f"null_check_{name}", value.isNull(), f"have no {name}")
        if field.minimum is not None:
            message = f"have {name} below {field.minimum}"
            yield Rule(f"min_value_{name}", value < field.minimum, message)
        if field.maximum is not None:
            message = f"have {name} above {field.maximum}"
            yield Rule(f"max_value_{name}", value > field.maximum, message)
        if field.allowed is not None:
            message = f"have an unlisted {name}, such as"
            yield Rule(
                f"allowed_values_{name}", is_disallowed_value(field), message, field
            )
