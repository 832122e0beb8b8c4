"""Data-quality checks. Each check queries for violations and passes if it finds none."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import sum_or_zero
from skyledger.functions.arrays import matching_labels
from skyledger.operators.frames import union_all
from skyledger.operators.joins import skew_join


class Check(ABC):
    """A data-quality rule evaluated on rows grouped by its ``columns``.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    ``name`` and ``column`` label the check in reports.
    """

    name: ClassVar[str]
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def pack(self, rows: DataFrame) -> DataFrame:
        """Encode ``columns`` compactly to reduce shuffle size, preserving nulls and distinctness."""
        return rows

    def concerns(self) -> Column:
        """Return a predicate for rows that can contribute to a violation. The scan may skip all others."""
        return F.lit(True)

    @abstractmethod
    def failures(self) -> Column:
        """Return an aggregate expression that counts the violations in one group. Null counts as zero."""

    def acquit(self, groups: DataFrame, failures_col: str) -> DataFrame:
        """Set ``failures_col`` to null for groups that are valid according to a reference table."""
        return groups

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return one row per violation: by default, each failing group with its ``row_count``."""
        groups = rows.filter(self.concerns()).groupBy(*self.columns)
        group_counts = groups.agg(
            F.count("*").alias("row_count"), self.failures().alias("failures")
        )
        return group_counts.filter(F.col("failures") > 0).drop("failures")


@dataclass(frozen=True)
class NotNull(Check):
    """Reports one violation per row with a null in the column."""

    name = "not_null"
    column: str

    def concerns(self) -> Column:
        return F.col(self.column).isNull()

    def failures(self) -> Column:
        return F.count_if(self.concerns())

    def violations(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.concerns())


@dataclass(frozen=True)
class Unique(Check):
    """Reports one violation per duplicated value. Nulls are ignored."""

    name = "unique"
    column: str

    def failures(self) -> Column:
        return F.when(F.col(self.column).isNotNull() & (F.count("*") > 1), 1)


@dataclass(frozen=True)
class UniqueDigest(Unique):
    """``Unique`` for hex digests, which are shuffled as binary to halve their size. Other strings are kept in full."""

    def pack(self, rows: DataFrame) -> DataFrame:
        text = F.col(self.column)
        # A digest is 16 bytes. Pad other values beyond that length so they cannot collide with one.
        padded = F.concat(F.lit(bytes(17)), text.cast("binary"))
        return rows.withColumn(
            self.column,
            F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(padded),
        )


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Reports one violation per duplicated composite key. Nulls are treated as equal."""

    name = "unique_combination"
    combination: Sequence[str]
    column: str = "grain"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.combination)

    def failures(self) -> Column:
        return F.when(F.count("*") > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports one violation per distinct value that is not in ``values``. Nulls are ignored."""

    name = "accepted_values"
    column: str
    values: Sequence[str]

    def concerns(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self) -> Column:
        return F.when(self.concerns(), 1)


@dataclass(frozen=True)
class Relationships(Check):
    """Reports one violation per row whose foreign key is not in the same column of ``parent``. Nulls are ignored."""

    name = "relationships"
    column: str
    parent: DataFrame

    def failures(self) -> Column:
        return F.count(self.column)

    def acquit(self, groups: DataFrame, failures_col: str) -> DataFrame:
        joined = groups.join(
            self._parent_keys().withColumn("has_parent", F.lit(True)),
            self.column,
            "left",
        )
        return joined.withColumn(
            failures_col, F.when(F.col("has_parent").isNull(), F.col(failures_col))
        ).drop("has_parent")

    def violations(self, rows: DataFrame) -> DataFrame:
        non_null_rows = rows.filter(F.col(self.column).isNotNull())
        return skew_join(
            non_null_rows, self._parent_keys(), self.column, "left_anti"
        ).select(*rows.columns)

    def _parent_keys(self) -> DataFrame:
        return self.parent.select(self.column).distinct()


def find_null_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find ``NotNull`` violations for several columns in one scan, labelling each with its ``column_name``."""
    is_null = {name: NotNull(name).concerns() for name in columns}
    invalid_rows = rows.filter(reduce(operator.or_, is_null.values()))
    return invalid_rows.select(
        F.explode(matching_labels(is_null)).alias("column_name"), *rows.columns
    )


def count_violations(rows: DataFrame, checks: Sequence[Check]) -> list[int]:
    """Count each check's violations in a single query. Checks on the same columns share an aggregation."""
    checks_by_label = {f"check_{index}": check for index, check in enumerate(checks)}
    checks_by_grouping: dict[tuple[str, ...], dict[str, Check]] = {}
    for label, check in checks_by_label.items():
        checks_by_grouping.setdefault(_choose_grouping_columns(check, checks), {})[
            label
        ] = check
    groups = union_all(
        _count_failures_by_group(rows, columns, batch)
        for columns, batch in checks_by_grouping.items()
    )
    (counts,) = groups.agg(*map(sum_or_zero, checks_by_label)).collect()
    return list(counts)


def _count_failures_by_group(
    rows: DataFrame, columns: Sequence[str], checks: dict[str, Check]
) -> DataFrame:
    """Return one row per group, with each check's failure count in a column named after its label."""
    candidates = rows.filter(
        reduce(operator.or_, [check.concerns() for check in checks.values()])
    )
    value_checks = [
        check for check in checks.values() if not isinstance(check, NotNull)
    ]
    if len(value_checks) == 1:
        candidates = value_checks[0].pack(candidates)
    groups = candidates.groupBy(*columns).agg(
        *[check.failures().alias(label) for label, check in checks.items()]
    )
    for label, check in checks.items():
        groups = check.acquit(groups, label)
    return groups.select(*checks)


def _choose_grouping_columns(check: Check, checks: Sequence[Check]) -> tuple[str, ...]:
    """Return the columns to group by for a check.

    Nulls can be counted in any grouping, so ``NotNull`` reuses the widest one, preferring those
    that already read its column.
    """
    if not isinstance(check, NotNull):
        return check.columns
    groupings = [other.columns for other in checks if not isinstance(other, NotNull)]
    return max(
        groupings,
        key=lambda columns: (check.column in columns, len(columns)),
        default=(),
    )
