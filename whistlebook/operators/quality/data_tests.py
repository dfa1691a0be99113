"""Data tests: four rule types, with any number of rules evaluated in a single aggregation.

Each rule emits a grouping key (`note`) per row, such as a column value or the owner ID of a row with a null. Each
relation is scanned once for all its rules, and rows are counted per rule and key. Foreign key checks need no join:
the parent also emits its keys, which marks the matching child keys as valid. Partial aggregation before the shuffle
keeps skewed values from becoming a bottleneck.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.functions.values import as_text
from whistlebook.sources.constants import create_literal_df

Relations = Mapping[str, DataFrame]

_RULE_KEY = ["test_name", "relation_name", "column_name"]


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a constraint on one column of a relation.

    Each rule type has a `test_name` and allows up to `allowed_rows` rows per grouping key. Failures are counted per
    violating row if `counts_rows` is set, and per distinct violating value otherwise.
    """

    test_name: ClassVar[str]
    allowed_rows: ClassVar[int] = 0
    counts_rows: ClassVar[bool] = False

    relation: str
    column: str

    @abstractmethod
    def note(self) -> Column:
        """Return the row's grouping key as an array of strings, or null to skip the row."""

    def excuses(self) -> dict[str, Column]:
        """Return expressions for the grouping keys exempt from this rule, keyed by source relation."""
        return {}


@dataclass(frozen=True)
class NotNull(Rule):
    """Require non-null values. `owner` names the column that identifies the affected match or entity."""

    test_name = "not_null"
    counts_rows = True

    owner: str

    def note(self) -> Column:
        return F.when(F.isnull(self.column), F.array(as_text(self.owner)))


@dataclass(frozen=True)
class Unique(Rule):
    """Require unique values, ignoring nulls. In a composite key, written `a,b`, nulls compare as equal."""

    test_name = "unique"
    allowed_rows = 1

    def note(self) -> Column:
        return (
            F.array(*map(as_text, self.column.split(",")))
            if "," in self.column
            else _violation_value(self.column)
        )


@dataclass(frozen=True)
class Relationship(Rule):
    """Require referential integrity: every non-null value must exist in the parent column."""

    test_name = "relationships"
    counts_rows = True

    parent: str
    parent_column: str

    def note(self) -> Column:
        return _violation_value(self.column)

    def excuses(self) -> dict[str, Column]:
        return {self.parent: _violation_value(self.parent_column)}


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Require every non-null value to be one of `values`."""

    test_name = "accepted_values"

    values: tuple[str | int, ...]

    def note(self) -> Column:
        return F.when(
            ~F.col(self.column).isin(*self.values), _violation_value(self.column)
        )


def find_violations(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Return the row count (`n_rows`) per rule and violating `value`. For `NotNull`, the value is the owner ID."""
    exprs_by_relation = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        exprs_by_relation[rule.relation].append(
            (F.lit(rule_no), F.lit(False), rule.note())
        )
        for relation, exempt_key in rule.excuses().items():
            exprs_by_relation[relation].append(
                (F.lit(rule_no), F.lit(True), exempt_key)
            )
    scans = (
        relations[relation].select(
            F.stack(
                F.lit(len(stack_rows)), *(expr for row in stack_rows for expr in row)
            )
        )
        for relation, stack_rows in exprs_by_relation.items()
    )
    grouping_keys = (
        reduce(DataFrame.union, scans)
        .toDF("rule_no", "is_excuse", "note")
        .dropna(subset="note")
    )
    value = F.when(F.size("note") == 1, F.get("note", 0)).otherwise(
        F.array_join("note", ",", "")
    )
    return (
        grouping_keys.groupBy("rule_no", "note")
        .agg(F.count("*").alias("n_rows"), F.bool_or("is_excuse").alias("is_excused"))
        .join(F.broadcast(_rule_table(grouping_keys.sparkSession, rules)), "rule_no")
        .filter("n_rows > allowed_rows AND NOT is_excused")
        .select(*_RULE_KEY, value.alias("value"), "n_rows")
    )


def summarize_violations(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its number of `failures` and whether it `passed`."""
    violation_counts = violations.groupBy(*_RULE_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_values")
    )
    failures = F.zeroifnull(
        F.when(F.col("counts_rows"), F.col("n_rows")).otherwise(F.col("n_values"))
    )
    return (
        _rule_table(violations.sparkSession, rules)
        .join(violation_counts, _RULE_KEY, "left")
        .select(*_RULE_KEY, failures.alias("failures"), (failures == 0).alias("passed"))
    )


def check_not_null(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Run the `NotNull` rules and return null counts per rule and affected owner ID."""
    return _violations_by_rule_type(NotNull, relations, rules, "owner_id")


def check_unique(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Run the `Unique` rules and return duplicate keys with their row counts."""
    return _violations_by_rule_type(Unique, relations, rules, "key_value")


def check_relationships(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Run the `Relationship` rules and return orphaned foreign keys with their row counts."""
    return _violations_by_rule_type(Relationship, relations, rules, "orphan_value")


def check_accepted_values(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Run the `AcceptedValues` rules and return invalid values with their row counts."""
    return _violations_by_rule_type(AcceptedValues, relations, rules, "bad_value")


def _violations_by_rule_type(
    rule_type: type[Rule],
    relations: Relations,
    rules: Sequence[Rule],
    value_column: str,
) -> DataFrame:
    violations = find_violations(
        relations, [rule for rule in rules if isinstance(rule, rule_type)]
    )
    return violations.drop("test_name").withColumnRenamed("value", value_column)


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a lookup table with one row per rule. Its size is independent of the data volume."""
    return create_literal_df(
        spark,
        [
            (i, r.test_name, r.relation, r.column, r.allowed_rows, r.counts_rows)
            for i, r in enumerate(rules)
        ],
        "rule_no int, test_name string, relation_name string, column_name string, "
        "allowed_rows int, counts_rows boolean",
    )


def _violation_value(column: str) -> Column:
    return F.when(F.isnotnull(column), F.array(as_text(column)))
