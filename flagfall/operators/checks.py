"""Data quality checks. Each check returns its violations and passes if there are none.

Checks reference tables by name and receive a mapping of names to DataFrames at run time.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import fits_broadcast
from flagfall.sources.literal import create_literal_df
from flagfall.sources.scratch import materialize_to_parquet

Tables = Mapping[str, DataFrame]


class Severity(StrEnum):
    """Severity of a failed check: an error stops the build, while a warning is only reported."""

    ERROR = "error"
    WARN = "warn"


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """Base class for a data quality check on the table named by `relation`."""

    relation: str
    severity: Severity = field(default=Severity.ERROR, kw_only=True)

    @property
    @abstractmethod
    def check_name(self) -> str:
        """The name of this check type in reports."""

    @property
    def column_name(self) -> str:
        """The checked column, or '' for a check on whole rows or the whole table."""
        return ""

    @property
    def identity(self) -> tuple[str, str, str]:
        """The (relation, check name, column name) key that identifies this check in reports."""
        return self.relation, self.check_name, self.column_name

    @property
    def reads(self) -> frozenset[str]:
        """The names of the tables this check depends on."""
        return frozenset({self.relation})

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation."""

    def tally(self, tables: Tables) -> DataFrame:
        """Return a single row with the violation count in `failures`."""
        return self.violations(tables).agg(F.count("*").alias("failures"))


@dataclass(frozen=True, eq=False)
class ColumnCheck(Check):
    """Base class for checks on a single column."""

    column: str

    @property
    def column_name(self) -> str:
        return self.column

    def _value_counts(self, tables: Tables, condition: Column) -> DataFrame:
        filtered_df = tables[self.relation].filter(condition)
        return filtered_df.groupBy(self.column).agg(F.count("*").alias("n_records"))


class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for invalid rows. A null result counts as a pass."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.relation].filter(self.is_broken())


class NotNull(ColumnCheck, RowCheck):
    """Report one violation per row in which the column is null."""

    check_name = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True, eq=False)
class RuleCheck(RowCheck):
    """Report one violation per row that matches the `broken_when` predicate."""

    name: str
    broken_when: Column

    @property
    def check_name(self) -> str:
        return self.name

    def is_broken(self) -> Column:
        return self.broken_when


class Unique(ColumnCheck):
    """Report one violation, with `n_records`, per duplicated non-null value."""

    check_name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        counts = self._value_counts(tables, F.col(self.column).isNotNull())
        return counts.filter(F.col("n_records") > 1)


@dataclass(frozen=True, eq=False)
class AcceptedValues(ColumnCheck):
    """Report one violation, with `n_records`, per distinct non-null value not in `values`."""

    values: Sequence[object]

    check_name = "accepted_values"

    def is_unlisted(self) -> Column:
        """Return a predicate that is true when the column is non-null and not in `values`."""
        return ~F.col(self.column).isin(*self.values)

    def violations(self, tables: Tables) -> DataFrame:
        return self._value_counts(tables, self.is_unlisted())


@dataclass(frozen=True, eq=False)
class Relationship(ColumnCheck):
    """Report one violation per row whose non-null foreign key is missing from the parent table."""

    parent: str
    parent_column: str

    check_name = "relationships"

    @property
    def reads(self) -> frozenset[str]:
        return frozenset({self.relation, self.parent})

    def parent_keys(self, tables: Tables) -> DataFrame:
        """Return the parent table's keys, aliased to the name of the checked column."""
        return tables[self.parent].select(F.col(self.parent_column).alias(self.column))

    def orphan_keys(self, tables: Tables) -> DataFrame:
        """Return the keys missing from the parent table, with their row counts in `n_records`.

        Both sides are reduced to one row per key before the join to avoid skew.
        """
        counts = self._value_counts(tables, F.col(self.column).isNotNull())
        return counts.join(
            self.parent_keys(tables).distinct(), self.column, "left_anti"
        )

    def violations(self, tables: Tables) -> DataFrame:
        child_df = tables[self.relation].filter(F.col(self.column).isNotNull())
        parent_keys = self.parent_keys(tables)
        if fits_broadcast(parent_keys):
            orphans = child_df.join(F.broadcast(parent_keys), self.column, "left_anti")
        else:
            orphans = child_df.join(
                materialize_to_parquet(self.orphan_keys(tables)),
                self.column,
                "left_semi",
            )
        return orphans.select(*child_df.columns)

    def tally(self, tables: Tables) -> DataFrame:
        orphan_count = F.coalesce(F.sum("n_records"), F.lit(0))
        return self.orphan_keys(tables).agg(orphan_count.alias("failures"))


@dataclass(frozen=True, eq=False)
class ExpectedColumns(Check):
    """Report one violation if the column names differ from `expected`. Reads only the schema.

    The comparison is case-sensitive and ignores order and types. The violation lists
    `missing_columns` in expected order and `extra_columns` in the table's order.
    """

    expected: Sequence[str]

    check_name = "columns"

    def differences(self, tables: Tables) -> list[tuple[str, str]]:
        """Return a list with one (missing, extra) pair, or an empty list if the names match."""
        actual = tables[self.relation].columns
        missing = ", ".join(name for name in self.expected if name not in actual)
        extra = ", ".join(name for name in actual if name not in self.expected)
        return [(missing, extra)] if missing or extra else []

    def violations(self, tables: Tables) -> DataFrame:
        spark = tables[self.relation].sparkSession
        schema = "missing_columns string, extra_columns string"
        return create_literal_df(spark, self.differences(tables), schema)

    def tally(self, tables: Tables) -> DataFrame:
        spark = tables[self.relation].sparkSession
        return create_literal_df(
            spark, [[len(self.differences(tables))]], "failures bigint"
        )


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """Report one violation per row that the custom query `find` returns for the table."""

    name: str
    find: Callable[[DataFrame], DataFrame]

    @property
    def check_name(self) -> str:
        return self.name

    def violations(self, tables: Tables) -> DataFrame:
        return self.find(tables[self.relation])
