"""Helpers for combining conditions and matching named rules. A null condition does not match."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    """Return true if any of the given columns is null."""
    return any_of(F.col(name).isNull() for name in column_names)


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule, or `default` if none matches."""
    return F.coalesce(
        *(F.when(rule, name) for name, rule in rules.items()), F.lit(default)
    )


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, in rule order."""
    return F.concat_ws(",", *(F.when(rule, name) for name, rule in rules.items()))
