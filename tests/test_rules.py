"""Tests for data quality rules and column cleaning on synthetic, deliberately corrupted rows."""

from __future__ import annotations

import pytest

from martflow.operators.rules import (
    Rule,
    RuleError,
    apply_rules,
    clean_columns,
    rejected_rows,
)
from tests.helpers import create_df, collect_sorted_rows, create_df_from_csv

ITEMS_CSV = """
id,price,freight,zip
a,10,9,01234
b,9,10,1234
c,-0.50,0,01234
d,abc,1,01234
e,,1,01234
,0,n/a,01234
"""


@pytest.fixture
def items(spark):
    return create_df_from_csv(spark, ITEMS_CSV)


def test_empty_rule_list_accepts_all_rows(items):
    assert collect_sorted_rows(apply_rules(items, [])) == collect_sorted_rows(items)
    assert rejected_rows(items, []).isEmpty()


def test_not_null_rule_is_case_insensitive_and_does_not_cast(items):
    valid_df = apply_rules(
        items, [Rule("ID", "IS_NOT_NULL"), Rule("price", "Is_Not_Null")]
    )
    assert collect_sorted_rows(valid_df, "id", "price") == [
        ("a", "10"),
        ("b", "9"),
        ("c", "-0.50"),
        ("d", "abc"),
    ]


def test_condition_without_quotes_casts_column_to_numeric(items):
    valid_df = apply_rules(items, [Rule("price", "price >= 0")])
    assert collect_sorted_rows(valid_df, "id", "price") == [
        (None, 0.0),
        ("a", 10.0),
        ("b", 9.0),
    ]


def test_casts_carry_over_to_subsequent_rules(items):
    valid_df = apply_rules(
        items, [Rule("freight", "freight >= 0"), Rule("price", "price > freight")]
    )
    assert collect_sorted_rows(valid_df, "id", "price", "freight") == [("a", 10.0, 9.0)]


def test_quoted_literal_or_disabled_cast_preserves_string_type(items):
    for rule in (
        Rule("zip", "zip LIKE '1%'"),
        Rule("zip", "length(zip) = 4", cast=None),
    ):
        assert collect_sorted_rows(apply_rules(items, [rule]), "id", "zip") == [
            ("b", "1234")
        ]


def test_malformed_value_in_another_column_rejects_row_without_failing_job(
    spark, items
):
    valid_df = apply_rules(items, [Rule("price", "price + freight >= 0")])
    assert collect_sorted_rows(valid_df, "id") == [("a",), ("b",)]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_unknown_column_raises(items):
    with pytest.raises(RuleError, match="Unknown column 'cost'"):
        apply_rules(items, [Rule("cost", "is_not_null")])


def test_rejected_rows_preserve_raw_values_and_report_first_failed_rule(items):
    rules = [
        Rule("id", "is_not_null"),
        Rule("price", "price >= 0", reason="negative"),
        Rule("freight", "freight > 0"),
    ]
    assert collect_sorted_rows(
        rejected_rows(items, rules),
        "id",
        "price",
        "failed_rule",
        "reason",
        "failed_rules",
    ) == [
        (None, "0", "id", "missing", 2),
        ("c", "-0.50", "price", "negative", 2),
        ("d", "abc", "price", "unreadable", 1),
        ("e", None, "price", "missing", 1),
    ]


def test_trimming_strips_spaces_but_not_tabs(spark):
    ids_df = create_df(spark, "id string", [(" u1 ",), ("u2\t",), (None,)])
    assert collect_sorted_rows(clean_columns(ids_df, {"id": "trim"})) == [
        (None,),
        ("u1",),
        ("u2\t",),
    ]


def test_rules_do_not_modify_caller_session_config(spark, monkeypatch):
    conf_set_calls = []
    monkeypatch.setattr(spark.conf, "set", lambda *args: conf_set_calls.append(args))
    df = create_df_from_csv(spark, "amount\n7\nabc")
    valid_df = apply_rules(df, [Rule("amount", "cast(amount AS int) > 0", cast=None)])
    assert (
        collect_sorted_rows(valid_df) == [("7",)]
        and valid_df.sparkSession is spark
        and not conf_set_calls
    )
