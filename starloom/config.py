"""Read feed patterns, schemas and options from a TOML file. Omitted settings use their defaults.

[staging]
allow_pickle = true

[load]
pair_lines = true

[feeds.order_delays]
pattern = "operations/late_orders*.csv"
columns = ["order_id", { name = "delay_in_days", reading = "integer", header = "days late" }]
"""

import dataclasses
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from starloom.errors import ConfigurationError
from starloom.sources.feeds import FEEDS, Feed, FeedColumn, ParseMode
from starloom.staging.area import StagingOptions
from starloom.warehouse.options import LoadOptions


@dataclass(frozen=True)
class Config:
    """All settings for a run except its directory paths."""

    feeds: Mapping[str, Feed] = field(default_factory=FEEDS.copy)
    staging: StagingOptions = field(default_factory=StagingOptions)
    load: LoadOptions = field(default_factory=LoadOptions)


def read_config(path: str | Path) -> Config:
    """Read a configuration file, rejecting unknown keys."""
    try:
        return _parse(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ConfigurationError(f"cannot use {path}: {error}") from error


def _parse(
    feeds: Mapping[str, dict] | None = None,
    staging: dict | None = None,
    load: dict | None = None,
) -> Config:
    overrides = {
        name: _parse_feed(name, settings) for name, settings in (feeds or {}).items()
    }
    config = Config(
        FEEDS | overrides, StagingOptions(**staging or {}), LoadOptions(**load or {})
    )
    for section in (config.staging, config.load, *overrides.values()):
        _validate_boolean_options(section)
    return config


def _validate_boolean_options(section: object) -> None:
    """Reject non-boolean values for boolean options, such as the truthy string "false"."""
    for setting in dataclasses.fields(section):
        if setting.type is bool and not isinstance(
            getattr(section, setting.name), bool
        ):
            raise TypeError(f"{setting.name} must be true or false")


def _parse_feed(name: str, settings: dict) -> Feed:
    """Override a built-in feed or define a new one, whose columns are inferred unless specified."""
    if "columns" in settings:
        settings = {
            **settings,
            "columns": tuple(map(_parse_column, settings["columns"])),
        }
    if name in FEEDS:
        return dataclasses.replace(FEEDS[name], **settings)
    return Feed(**{"name": name, "staged_table": name, "columns": (), **settings})


def _parse_column(column: str | dict) -> FeedColumn:
    if isinstance(column, str):
        return FeedColumn(column)
    return FeedColumn(
        **{**column, "reading": ParseMode(column.get("reading", ParseMode.TEXT))}
    )
