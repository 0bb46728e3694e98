"""Declarative data quality checks on named tables, and a runner that evaluates them all in a single shuffle.

Each check defines a predicate for its candidate rows. The runner scans every table once, emits each row's values
for the checks that apply to it, and counts by check and value. These counts reveal both duplicates and orphaned
foreign keys, so no join is needed and a hot foreign key is partially aggregated before the shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality rule on one column, or a comma-separated list of columns, of the table ``model``."""

    model: str
    column: str

    name: ClassVar[str]
    # A value is a violation when it occurs in at least this many candidate rows.
    threshold: ClassVar[int] = 1
    # Whether to count one failure per violating row rather than one per distinct value.
    fails_per_row: ClassVar[bool] = False

    @property
    def columns(self) -> list[str]:
        return self.column.split(",")

    def suspects(self) -> Column:
        """Return a predicate for the candidate rows that may violate this check."""
        return F.isnotnull(self.column)


@dataclass(frozen=True)
class NotNull(Check):
    name = "not_null"
    fails_per_row = True

    def suspects(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values. Nulls are ignored."""

    name = "unique"
    threshold = 2


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Check that each combination of column values is unique. Null counts as a value."""

    name = "unique_combination"
    threshold = 2

    def suspects(self) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value exactly matches one of ``values``. Nulls are ignored."""

    values: tuple

    name = "accepted_values"

    def suspects(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against the column of the same name in the ``parent`` table. Nulls are ignored."""

    parent: str

    name = "relationships"
    fails_per_row = True


def find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each check's violating ``values`` as an array of strings, with their record counts."""
    return _with_check_metadata(
        _count_violations(tables, checks), checks, "values", "n_records"
    )


def build_check_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count, including checks that passed."""
    violations = _count_violations(tables, checks)
    failure_count = F.when(
        _lookup_by_check([check.fails_per_row for check in checks]), F.col("n_records")
    ).otherwise(1)
    all_checks = violations.sparkSession.range(len(checks), numPartitions=1).selectExpr(
        "int(id) AS check", "0 AS failures"
    )
    totals = (
        union_all(
            [violations.select("check", failure_count.alias("failures")), all_checks]
        )
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
    )
    return _with_check_metadata(
        totals, checks, "failures", (F.col("failures") == 0).alias("passed")
    )


def find_null_rows(tables: Tables, checks: Sequence[NotNull]) -> DataFrame:
    """Return every not-null violation, with the table's first column as ``row_key``."""
    null_exprs_by_model = defaultdict(list)
    for check in checks:
        null_exprs_by_model[check.model].append(F.when(check.suspects(), check.column))
    return union_all(
        tables[model].select(
            F.lit(model).alias("model"),
            F.explode(F.array(*exprs)).alias("column_name"),
            tables[model][0].alias("row_key"),
        )
        for model, exprs in null_exprs_by_model.items()
    ).filter(F.isnotnull("column_name"))


def find_orphan_rows(tables: Tables, checks: Sequence[Relationship]) -> DataFrame:
    """Return rows with a missing parent, with the table's first column as ``row_key``. All checks share one join."""
    foreign_keys_by_model = defaultdict(list)
    for check in checks:
        foreign_keys_by_model[check.model].append(
            f"struct('{check.column}' AS column_name, '{check.parent}' AS parent, `{check.column}` AS missing_key)"
        )
    children = union_all(
        tables[model].selectExpr(
            f"'{model}' AS model",
            f"`{tables[model].columns[0]}` AS row_key",
            f"inline(array({', '.join(exprs)}))",
        )
        for model, exprs in foreign_keys_by_model.items()
    )
    parents = union_all(
        tables[parent].selectExpr(
            f"'{column}' AS column_name",
            f"'{parent}' AS parent",
            f"`{column}` AS missing_key",
        )
        for parent, column in sorted({(check.parent, check.column) for check in checks})
    )
    orphans = skew_join(
        children.filter(F.isnotnull("missing_key")),
        parents,
        parents.columns,
        "left_anti",
    )
    return orphans.select("model", "column_name", "row_key", "missing_key")


def _count_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    exprs_by_model = defaultdict(list)
    for check_index, check in enumerate(checks):
        values_sql = ", ".join(f"string(`{column}`)" for column in check.columns)
        struct_template = f"struct({check_index} AS check, array({values_sql}) AS values, {{}} AS is_parent)"
        exprs_by_model[check.model].append(
            F.when(check.suspects(), F.expr(struct_template.format(False)))
        )
        if isinstance(check, Relationship):
            exprs_by_model[check.parent].append(F.expr(struct_template.format(True)))
    return (
        union_all(
            tables[model].select(F.inline(F.array(*exprs)))
            for model, exprs in exprs_by_model.items()
        )
        .filter(F.isnotnull("check"))
        .groupBy("check", "values")
        .agg(F.count("*").alias("n_records"), F.max("is_parent").alias("has_parent"))
        .filter(
            ~F.col("has_parent")
            & (
                F.col("n_records")
                >= _lookup_by_check([check.threshold for check in checks])
            )
        )
    )


def _lookup_by_check(values: list) -> Column:
    return F.lit(values)[F.col("check")]


def _with_check_metadata(
    results: DataFrame, checks: Sequence[Check], *columns: Column | str
) -> DataFrame:
    return results.select(
        _lookup_by_check([check.model for check in checks]).alias("model"),
        _lookup_by_check([check.name for check in checks]).alias("check_name"),
        _lookup_by_check([check.column for check in checks]).alias("column_name"),
        *columns,
    )
