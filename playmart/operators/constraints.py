"""Validate constraints that Parquet cannot enforce, counting a batch's violations in one Spark action."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, zeroifnull

from playmart.functions.text import concat_matching_names

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A row-level check constraint. As in SQL, false is a violation and null is not.

    An advisory check is reported but does not reject the batch.
    """

    name: str
    condition: str | Column
    advisory: bool = False

    def is_broken(self) -> Column:
        return ~(
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


@dataclass(frozen=True)
class Unique:
    """A unique constraint. Every row of a duplicate key is a violation; keys containing a null are ignored."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class OnePerGroup:
    """Exactly one row per `key` must have the boolean column `flag` set. Violations are counted per group."""

    name: str
    key: str
    flag: str


@dataclass(frozen=True)
class ForeignKey:
    """Non-null values of `column` must exist in `parent`, a single-column DataFrame of unique keys."""

    name: str
    column: str
    parent: DataFrame


Constraint = Check | Unique | OnePerGroup | ForeignKey


def not_null(*columns: str) -> Check:
    return Check(
        "not_null", " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
    )


def max_lengths(*, advisory: bool = False, **limits: int) -> Check:
    """Build a check on maximum lengths in Unicode code points, given as `column=limit`."""
    condition = " AND ".join(
        f"length(`{column}`) <= {limit}" for column, limit in limits.items()
    )
    return Check("length", condition, advisory)


def build_foreign_key(name: str, column: str, parent: DataFrame) -> Check | ForeignKey:
    """Build a foreign key to unique integer keys. If they are contiguous, a range check replaces the join."""
    min_key, max_key, count = (
        parent.toDF("key").selectExpr("min(key)", "max(key)", "count(key)").first()
    )
    if count and max_key - min_key + 1 == count:
        return Check(name, col(column).between(min_key, max_key))
    return ForeignKey(name, column, parent)


class ConstraintViolation(ValueError):
    """Raised when a batch violates its table's constraints and is not written."""

    def __init__(self, table: str, violations: Mapping[str, int]) -> None:
        super().__init__(
            f"{table} rejected a batch; offending rows per constraint: {violations}"
        )
        self.violations = violations


def enforce_constraints(
    df: DataFrame, constraints: Sequence[Constraint], table: str
) -> list[Check]:
    """Raise `ConstraintViolation` if a required constraint fails; otherwise log and return failed advisory checks."""
    failed = {
        name: count
        for name, count in count_violations(df, constraints).items()
        if count
    }
    advisories = [
        check
        for check in _filter_by_type(Check, constraints)
        if check.advisory and check.name in failed
    ]
    if len(advisories) < len(failed):
        raise ConstraintViolation(table, failed)
    if advisories:
        log.warning("%s takes rows that break advisory checks: %s", table, failed)
    return advisories


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `broken_rules`, the names of the checks that each row fails; empty for a valid row."""
    return df.withColumn(
        "broken_rules",
        concat_matching_names({check.name: check.is_broken() for check in checks}),
    )


def count_violations(
    df: DataFrame, constraints: Sequence[Constraint]
) -> dict[str, int]:
    """Count violations per constraint. Only the counts are collected to the driver."""
    count_dfs = [
        _count_duplicate_key_rows(df, unique)
        for unique in _filter_by_type(Unique, constraints)
    ]
    count_dfs += [
        _count_one_per_group_violations(df, rule)
        for rule in _filter_by_type(OnePerGroup, constraints)
    ]
    violation_exprs = {
        check.name: check.is_broken() for check in _filter_by_type(Check, constraints)
    }
    for foreign_key in _filter_by_type(ForeignKey, constraints):
        parent = foreign_key.parent.toDF(foreign_key.column).withColumn(
            f"_{foreign_key.name}", lit(True)
        )
        df = df.join(parent, foreign_key.column, "left")
        violation_exprs[foreign_key.name] = isnotnull(foreign_key.column) & isnull(
            f"_{foreign_key.name}"
        )
    if violation_exprs:
        row_level_counts = df.agg(
            *(count_if(expr).alias(name) for name, expr in violation_exprs.items())
        )
        count_dfs.append(row_level_counts.unpivot([], None, "rule", "violations"))
    counts = dict(reduce(DataFrame.union, count_dfs).collect())
    return {constraint.name: counts[constraint.name] for constraint in constraints}


def _filter_by_type(constraint_type: type, constraints: Sequence[Constraint]) -> list:
    return [
        constraint
        for constraint in constraints
        if isinstance(constraint, constraint_type)
    ]


def _count_duplicate_key_rows(df: DataFrame, unique: Unique) -> DataFrame:
    duplicate_keys = (
        df.dropna(subset=unique.columns)
        .groupBy(*unique.columns)
        .count()
        .filter("count > 1")
    )
    return duplicate_keys.agg(lit(unique.name), zeroifnull(F.sum("count")))


def _count_one_per_group_violations(df: DataFrame, rule: OnePerGroup) -> DataFrame:
    groups = df.groupBy(rule.key).agg(count_if(rule.flag).alias("flagged"))
    return groups.agg(lit(rule.name), count_if(col("flagged") != 1))
