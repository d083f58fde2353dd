"""Map codes and flags to readable values. String comparisons are always exact."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(
    code: Column, labels: Mapping[object, object], default: object = None
) -> Column:
    """Map a code to its label, falling back to `default` for unmapped or null codes."""
    label_map = F.create_map(
        *(F.lit(item) for entry in labels.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(label_map, code), F.lit(default))


def yes_no(flag: Column) -> Column:
    """Map 'Y' to true, 'N' to false and anything else to null."""
    return decode(flag, {"Y": True, "N": False})


def normalize_placeholders(
    text: Column, placeholders: Collection[str], label: str
) -> Column:
    """Replace placeholder values with `label`, preserving nulls."""
    return F.when(text.isin(*placeholders), label).otherwise(text)
