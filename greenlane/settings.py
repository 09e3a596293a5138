"""Load job settings from a TOML file: source locations, output location and policy."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from greenlane.errors import SettingError
from greenlane.policy import Corrections, Policy
from greenlane.sources.database import Database, database_inputs
from greenlane.sources.inputs import Inputs, TableMapping
from greenlane.sources.schemas import SCHEMAS

Section = TypeVar("Section")

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Settings:
    """Configuration for a job.

    Attributes:
        source: A folder of Parquet tables. If set, ``database`` and ``tables`` are ignored.
        database: The database containing ``tables``. If unset, the Spark catalog is used.
        tables: The database or catalog mapping for each source table.
        output: The root output folder. Each job writes to its own subfolder.
        policy: The thresholds and options for the rules.
        spark: Spark settings that override the recommended ones.
    """

    source: str | None = None
    database: Database | None = None
    tables: Mapping[str, TableMapping] = field(default_factory=dict)
    output: str | None = None
    policy: Policy = field(default_factory=Policy)
    spark: Mapping[str, str] = field(default_factory=dict)

    def inputs(self, spark: SparkSession) -> Inputs:
        """Return the inputs for the configured Parquet folder, database or catalog."""
        if self.source:
            return Inputs.from_parquet(spark, self.source)
        if self.database:
            return database_inputs(spark, self.database, self.tables)
        if self.tables:
            return Inputs.from_catalog(spark, self.tables)
        raise SettingError("missing setting: source, database or tables")


def load_settings(path: str | os.PathLike) -> Settings:
    """Load a settings file, expanding ``${NAME}`` environment variables in string values."""
    try:
        config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingError(f"cannot read the settings in {path}: {error}") from error

    policy = config.get("policy", {})
    corrections = _parse_section(
        Corrections, "policy.corrections", policy.get("corrections", {})
    )
    config["policy"] = _parse_section(
        Policy, "policy", policy | {"corrections": corrections}
    )
    if "database" in config:
        config["database"] = _parse_section(Database, "database", config["database"])
    for name, table_config in config.get("tables", {}).items():
        if name not in SCHEMAS:
            raise SettingError(f"[tables.{name}] is none of {', '.join(SCHEMAS)}")
        config["tables"][name] = _parse_section(
            TableMapping, f"tables.{name}", table_config
        )
    return _parse_section(Settings, "top level", config)


def _parse_section(
    factory: Callable[..., Section], name: str, config: Mapping[str, Any]
) -> Section:
    try:
        return factory(**config)
    except TypeError as error:
        raise SettingError(
            f"missing or unknown setting in [{name}]: {error}"
        ) from error


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    return (
        _ENV_VAR_PATTERN.sub(_lookup_env_var, value)
        if isinstance(value, str)
        else value
    )


def _lookup_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise SettingError(f"missing setting: the environment variable {match[1]}")
    return os.environ[match[1]]
