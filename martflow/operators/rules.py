"""Cleaning steps, repairs and data quality rules, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

from martflow.functions.names import column
from martflow.session import bind_to_session, clone_session

NOT_NULL = "is_not_null"
AUTOMATIC_CAST = "auto"
FAILURES = "_failures"
REJECTION_COLUMNS = ("failed_rule", "reason", "failed_rules")
CLEANERS = {"trim": trim, "lower": lower, "upper": upper}

# Rules exist to catch dirty data, so a failed cast must reject the row rather than fail the job.
_LENIENT_CAST_SETTINGS = {"spark.sql.ansi.enabled": "false"}
_SOURCE, _UNREPAIRED = "_source", "_unrepaired"


class RuleError(ValueError):
    """Raised when a rule or cleaning step is incompatible with its target table."""


@dataclass(frozen=True)
class Rule:
    """A row-level data quality rule, identified by the column it validates.

    `condition` is the case-insensitive keyword `is_not_null` or a SQL predicate; both false and null fail the row.
    Before a SQL predicate is evaluated, its column is cast to the type `cast` and keeps that type. By default,
    strings are cast to double unless the condition contains a single quote; None disables casting.
    `reason` is reported for a value that can be parsed but fails the condition.
    """

    column: str
    condition: str
    cast: str | None = AUTOMATIC_CAST
    reason: str = "invalid"

    @property
    def checks_null(self) -> bool:
        return self.condition.lower() == NOT_NULL


@dataclass(frozen=True)
class Repair:
    """A fix for malformed strings that replaces every regex match in a column."""

    column: str
    pattern: str
    replacement: str


def _resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve a configured column name against the DataFrame's columns, ignoring case."""
    for candidate in df.columns:
        if candidate.lower() == name.lower():
            return candidate
    available_columns = ", ".join(
        candidate for candidate in df.columns if not candidate.startswith("_")
    )
    raise RuleError(f"Unknown column '{name}'; the table has: {available_columns}")


def _prepare_rule(df: DataFrame, rule: Rule) -> tuple[DataFrame, Column]:
    """Return the DataFrame with the rule's cast applied, and the rule's predicate."""
    name = _resolve_column_name(df, rule.column)
    if rule.checks_null:
        return df, column(name).isNotNull()
    target_type = rule.cast
    if target_type == AUTOMATIC_CAST:
        needs_numeric_cast = (
            isinstance(df.schema[name].dataType, StringType)
            and "'" not in rule.condition
        )
        target_type = "double" if needs_numeric_cast else None
    cast_df = (
        df.withColumn(name, column(name).try_cast(target_type)) if target_type else df
    )
    return cast_df, expr(rule.condition)


def _check_with_lenient_casts(
    df: DataFrame, rules: Sequence[Rule], check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Analyse `check(df)` in a cloned session with ANSI mode off, leaving the caller's settings unchanged."""
    if all(rule.checks_null for rule in rules):
        return check(df)
    return bind_to_session(
        check(
            bind_to_session(df, clone_session(df.sparkSession, _LENIENT_CAST_SETTINGS))
        ),
        df.sparkSession,
    )


def clean_columns(df: DataFrame, cleaning_steps: Mapping[str, str]) -> DataFrame:
    """Apply one of `CLEANERS` to each named column. `trim` strips spaces, but not tabs."""
    cleaners = {
        _resolve_column_name(df, name): CLEANERS[step]
        for name, step in cleaning_steps.items()
    }
    return (
        df.withColumns({name: clean(column(name)) for name, clean in cleaners.items()})
        if cleaners
        else df
    )


def repair_columns(df: DataFrame, repairs: Sequence[Repair]) -> DataFrame:
    """Apply the repairs in order."""
    for repair in repairs:
        name = _resolve_column_name(df, repair.column)
        df = df.withColumn(
            name, regexp_replace(column(name), repair.pattern, repair.replacement)
        )
    return df


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Rules apply in order, so later rules see earlier casts."""

    def filter_valid_rows(input_df: DataFrame) -> DataFrame:
        for rule in rules:
            input_df, predicate = _prepare_rule(input_df, rule)
            input_df = input_df.filter(predicate)
        return input_df

    return _check_with_lenient_casts(df, rules, filter_valid_rows)


def with_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `FAILURES` array, holding each rule's failure reason or null. Input columns are unchanged.

    The reason is 'missing' for a null, 'unreadable' for a failed cast, and otherwise the rule's `reason`.
    """
    failure_cols = [f"{FAILURES}_{index}" for index in range(len(rules))]

    def add_failure_reasons(input_df: DataFrame) -> DataFrame:
        checked = input_df.withColumn(_SOURCE, struct(*map(column, df.columns)))
        for failure_col, rule in zip(failure_cols, rules):
            name = _resolve_column_name(df, rule.column)
            checked, predicate = _prepare_rule(checked, rule)
            reason = (
                when(predicate, lit(None))
                .when(col(_SOURCE)[name].isNull(), "missing")
                .when(column(name).isNull(), "unreadable")
                .otherwise(rule.reason)
            )
            checked = checked.withColumn(failure_col, reason)
        return checked.select(
            f"{_SOURCE}.*", array(*failure_cols).cast("array<string>").alias(FAILURES)
        )

    return _check_with_lenient_casts(df, rules, add_failure_reasons)


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass all `rules`, which must be a prefix of those given to `with_failures`."""
    predicate = lit(True)
    for index in range(len(rules)):
        predicate &= col(FAILURES)[index].isNull()
    return predicate


def rejected_rows(
    df: DataFrame, rules: Sequence[Rule], repairs: Sequence[Repair] = ()
) -> DataFrame:
    """Return exactly the rows that `apply_rules` drops even after repairs, with their original values and types.

    `failed_rule` and `reason` describe the first rule that a row fails; `failed_rules` counts all its failures.
    """
    first_failed_rule = coalesce(
        *(
            when(col(FAILURES)[index].isNotNull(), rule.column)
            for index, rule in enumerate(rules)
        ),
        lit(None).cast("string"),
    )
    reasons = array_compact(FAILURES)
    repaired = repair_columns(
        df.withColumn(_UNREPAIRED, struct(*map(column, df.columns))), repairs
    )
    return (
        with_failures(repaired, rules)
        .filter(~passes_all(rules))
        .select(f"{_UNREPAIRED}.*", FAILURES)
        .withColumns(
            dict(zip(REJECTION_COLUMNS, (first_failed_rule, reasons[0], size(reasons))))
        )
        .drop(FAILURES)
    )
