"""Tests for configuration loading and validation."""

from __future__ import annotations

import pytest

from martflow.config import (
    ENTITIES,
    ConfigError,
    load_config,
    parse_config,
    load_retail_config,
)
from martflow.operators.rules import Rule

SILVER_CONFIG = {"source_table": "a", "target_table": "b", "checkpoint": "c"}


def test_retail_config_covers_all_entities_and_substitutes_variables():
    config = load_retail_config(namespace="shop", landing="/in")
    assert tuple(config.bronze) == tuple(config.silver) == ENTITIES
    assert config.bronze["orders"].source_path == "/in/orders"
    assert (
        config.silver["orders"].source_table
        == config.bronze["orders"].target_table
        == "shop.bronze_orders"
    )


def test_overlay_overrides_only_specified_settings():
    base = load_retail_config().silver
    overridden = load_retail_config("trimmed_buyers").silver
    assert overridden["customers"].data_cleaning == {"customer_unique_id": "trim"}
    assert (
        overridden["customers"].data_quality_filters
        == base["customers"].data_quality_filters
    )


def test_short_and_long_form_rules_preserve_order():
    filters = {
        "zip": {"condition": "length(zip) = 5", "cast": None},
        "id": "is_not_null",
    }
    config = parse_config(
        {"silver": {"x": {**SILVER_CONFIG, "data_quality_filters": filters}}}
    )
    expected = (Rule("zip", "length(zip) = 5", cast=None), Rule("id", "is_not_null"))
    assert config.silver["x"].data_quality_filters == expected


@pytest.mark.parametrize(
    ("document", "message"),
    [
        ({"platinum": {}}, "Unknown section"),
        (
            {"bronze": {"x": {"source_path": "a"}}},
            "missing setting target_table, checkpoint",
        ),
        (
            {"silver": {"x": {**SILVER_CONFIG, "filters": {}}}},
            "unknown setting filters",
        ),
        (
            {"silver": {"x": {**SILVER_CONFIG, "data_cleaning": {"id": "polish"}}}},
            "unknown step polish",
        ),
        (
            {"silver": {"x": {**SILVER_CONFIG, "data_quality_filters": {"id": None}}}},
            "needs a condition",
        ),
        ({"gold": {"namespace": "${nowhere}"}}, "No value for variable nowhere"),
    ],
)
def test_invalid_config_raises_descriptive_error(document, message):
    with pytest.raises(ConfigError, match=message):
        parse_config(document)


def test_rejects_missing_files_and_unknown_entities(tmp_path):
    with pytest.raises(ConfigError, match="No configuration"):
        load_config()
    with pytest.raises(ConfigError, match="Cannot read"):
        load_config(tmp_path / "absent.yml")
    with pytest.raises(ConfigError, match="Unknown entity order$"):
        load_retail_config().only("order")
