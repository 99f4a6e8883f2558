"""Configuration for the bronze, silver and gold layers. See `configs/retail.yml` for a complete example."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from martflow.operators.rules import (
    CLEANERS,
    Repair,
    Rule,
    apply_rules,
    clean_columns,
    rejected_rows,
    repair_columns,
)

ENTITIES = ("orders", "order_items", "products", "customers")

# Order statuses that never count as a sale.
EXCLUDED_STATUSES = ("canceled", "unavailable")

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")
_SECTIONS = ("variables", "bronze", "silver", "gold")


class ConfigError(ValueError):
    """Raised when the configuration is missing, incomplete or contains an unknown key."""


@dataclass(frozen=True)
class BronzeEntity:
    """Settings for a landing directory and its bronze table, which has `required_columns` even if no file does yet.

    If `lookback_days` is set, the directory has one subdirectory per day. Only the latest ingested day, the
    `lookback_days` days before it and any later days are scanned.
    """

    source_path: str
    target_table: str
    checkpoint: str
    required_columns: Sequence[str] = ()
    max_files_per_trigger: int = 100_000
    lookback_days: int | None = None

    def __post_init__(self) -> None:
        if self.lookback_days is not None and (
            not isinstance(self.lookback_days, int) or self.lookback_days < 0
        ):
            raise ConfigError(
                f"lookback_days of {self.target_table} must be a whole number of 0 or more"
            )


@dataclass(frozen=True)
class SilverEntity:
    """Settings for a silver table: its bronze source, data quality rules and optional quarantine table.

    `max_files_per_trigger` counts loads instead of files if the bronze table is managed by this library.
    """

    source_table: str
    target_table: str
    checkpoint: str
    data_cleaning: Mapping[str, str] = field(default_factory=dict)
    data_quality_filters: Sequence[Rule] = ()
    quarantine_table: str | None = None
    max_files_per_trigger: int = 100_000
    data_repairs: Sequence[Repair] = ()

    @property
    def tables(self) -> list[str]:
        """The output tables: the target table and, if configured, the quarantine table."""
        return [table for table in (self.target_table, self.quarantine_table) if table]

    def validate(self, bronze_df: DataFrame) -> DataFrame:
        """Clean and repair bronze rows, then return those that pass the data quality rules."""
        repaired_df = repair_columns(
            clean_columns(bronze_df, self.data_cleaning), self.data_repairs
        )
        return apply_rules(repaired_df, self.data_quality_filters)

    def rejects(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows that fail validation, cleaned but not repaired, with their rejection reasons."""
        return rejected_rows(
            clean_columns(bronze_df, self.data_cleaning),
            self.data_quality_filters,
            self.data_repairs,
        )


@dataclass(frozen=True)
class GoldLayer:
    """Settings for the gold marts. `namespace` defaults to that of the silver orders table.

    The star schema is written to the same namespace and tracks its progress in `star_checkpoint`.
    """

    namespace: str | None = None
    excluded_statuses: Sequence[str] = EXCLUDED_STATUSES
    star_checkpoint: str | None = None


@dataclass(frozen=True)
class Config:
    """Pipeline configuration: bronze and silver entities keyed by name, plus the gold layer settings."""

    bronze: Mapping[str, BronzeEntity] = field(default_factory=dict)
    silver: Mapping[str, SilverEntity] = field(default_factory=dict)
    gold: GoldLayer = GoldLayer()

    @property
    def layer_tables(self) -> list[str]:
        """The names of all configured bronze, silver and quarantine tables."""
        ingested = (entity.target_table for entity in self.bronze.values())
        validated = (
            table
            for entity in self.silver.values()
            for table in (entity.source_table, *entity.tables)
        )
        return list(dict.fromkeys([*ingested, *validated]))

    def only(self, *entities: str) -> Config:
        """Return a copy of the configuration restricted to the given entities."""
        unknown = sorted(set(entities) - {*self.bronze, *self.silver})
        if unknown:
            raise ConfigError(f"Unknown entity {', '.join(unknown)}")
        return dataclasses.replace(
            self,
            bronze={
                name: entity for name, entity in self.bronze.items() if name in entities
            },
            silver={
                name: entity for name, entity in self.silver.items() if name in entities
            },
        )

    def amend(self, layer: str, entity: str, **overrides: object) -> Config:
        """Return a copy of the configuration with `overrides` applied to one 'bronze' or 'silver' entity."""
        entities = dict(getattr(self, layer))
        entities[entity] = dataclasses.replace(entities[entity], **overrides)
        return dataclasses.replace(self, **{layer: entities})


def _build_dataclass(cls: type, settings: Mapping, key_path: str):
    """Instantiate a dataclass from `settings`, raising a `ConfigError` that lists any unknown or missing keys."""
    fields = dataclasses.fields(cls)
    unknown = sorted(set(settings) - {item.name for item in fields})
    if unknown:
        raise ConfigError(f"{key_path}: unknown setting {', '.join(unknown)}")
    required = [
        item.name
        for item in fields
        if item.default is item.default_factory is dataclasses.MISSING
    ]
    missing = [name for name in required if not settings.get(name)]
    if missing:
        raise ConfigError(f"{key_path}: missing setting {', '.join(missing)}")
    return cls(**settings)


def _parse_rule(name: str, spec: str | Mapping, key_path: str) -> Rule:
    settings = spec if isinstance(spec, Mapping) else {"condition": spec}
    if not isinstance(settings.get("condition"), str):
        raise ConfigError(f"{key_path}.{name}: a rule needs a condition as text")
    return _build_dataclass(Rule, {**settings, "column": name}, f"{key_path}.{name}")


def _parse_repairs(settings: Mapping, key_path: str) -> tuple[Repair, ...]:
    repairs = []
    for name, steps in (settings.get("data_repairs") or {}).items():
        if not isinstance(steps, Mapping) or not all(
            isinstance(text, str) for text in (*steps, *steps.values())
        ):
            raise ConfigError(
                f"{key_path}.data_repairs.{name}: expected patterns with their replacements, as text"
            )
        repairs += [Repair(name, *step) for step in steps.items()]
    return tuple(repairs)


def _parse_silver_entity(settings: Mapping, key_path: str) -> SilverEntity:
    cleaning = settings.get("data_cleaning") or {}
    unknown = sorted(set(cleaning.values()) - set(CLEANERS))
    if unknown:
        raise ConfigError(
            f"{key_path}.data_cleaning: unknown step {', '.join(unknown)}"
        )
    filters = settings.get("data_quality_filters") or {}
    rules = tuple(
        _parse_rule(name, spec, f"{key_path}.data_quality_filters")
        for name, spec in filters.items()
    )
    parsed = {
        "data_cleaning": cleaning,
        "data_quality_filters": rules,
        "data_repairs": _parse_repairs(settings, key_path),
    }
    return _build_dataclass(SilverEntity, {**settings, **parsed}, key_path)


def _fill(value: object, variables: Mapping[str, str]) -> object:
    """Recursively substitute ${name} placeholders in the string values of a nested mapping."""
    if isinstance(value, Mapping):
        return {key: _fill(item, variables) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    undefined = [name for name in _PLACEHOLDER.findall(value) if name not in variables]
    if undefined:
        raise ConfigError(f"No value for variable {', '.join(undefined)} in '{value}'")
    return _PLACEHOLDER.sub(lambda match: str(variables[match[1]]), value)


def parse_config(*documents: Mapping, **variables: str) -> Config:
    """Build a configuration from parsed documents. Later documents override earlier ones setting by setting."""
    merged: dict[str, dict] = {section: {} for section in _SECTIONS}
    for document in documents:
        for section, content in document.items():
            if section not in merged:
                raise ConfigError(
                    f"Unknown section '{section}'; expected {', '.join(_SECTIONS)}"
                )
            for key, value in (content or {}).items():
                is_entity = section in ("bronze", "silver")
                merged[section][key] = (
                    {**merged[section].get(key, {}), **(value or {})}
                    if is_entity
                    else value
                )
    resolved = _fill(merged, {**merged["variables"], **variables})
    return Config(
        bronze={
            name: _build_dataclass(BronzeEntity, spec, f"bronze.{name}")
            for name, spec in resolved["bronze"].items()
        },
        silver={
            name: _parse_silver_entity(spec, f"silver.{name}")
            for name, spec in resolved["silver"].items()
        },
        gold=_build_dataclass(GoldLayer, resolved["gold"], "gold"),
    )


def _read_document(path: str | Path) -> Mapping:
    try:
        document = yaml.safe_load(Path(path).read_text("utf-8")) or {}
    except (OSError, yaml.YAMLError) as error:
        raise ConfigError(f"Cannot read the configuration {path}: {error}") from error
    if not isinstance(document, Mapping):
        raise ConfigError(f"{path} must hold the sections {', '.join(_SECTIONS)}")
    return document


def load_config(*paths: str | Path, **variables: str) -> Config:
    """Load and merge YAML files into one configuration. `variables` override those defined in the files."""
    if not paths:
        raise ConfigError("No configuration file was given.")
    return parse_config(*map(_read_document, paths), **variables)


def load_retail_config(*overlays: str, **variables: str) -> Config:
    """Load the bundled retail configuration and apply the bundled `overlays` (file names without .yml)."""
    config_dir = resources.files("martflow") / "configs"
    yaml_texts = (
        (config_dir / f"{name}.yml").read_text("utf-8")
        for name in ("retail", *overlays)
    )
    return parse_config(*map(yaml.safe_load, yaml_texts), **variables)
