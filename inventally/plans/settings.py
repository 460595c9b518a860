"""Sector run settings and multi-sector configuration loading."""

from __future__ import annotations

import json
import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

from inventally.operators.sectors import BUILT_IN_SECTORS
from inventally.sources.storage import join_path
from inventally.sources.tables import CATALOG_PREFIX, STORE_PREFIX

TABLE = "table"
TEXT = "text"
MULTILINE_TEXT = "multiline_text"
DELIVERIES = "deliveries"
REGISTRY_FORMATS = (TABLE, TEXT, MULTILINE_TEXT, DELIVERIES)

DEFAULT_SETTINGS = {
    "publications": "data/raw/publications.parquet",
    "registry": "data/raw/registry.txt",
    "out_dir": "data/output",
    "cache_dir": "data/processed",
}
DIRECTORY_SETTINGS = ("out_dir", "cache_dir")


class ConfigError(ValueError):
    """Raised when settings are incomplete or inconsistent."""


def infer_registry_format(registry: str) -> str:
    """Infer a registry's format from its location."""
    is_table = registry.startswith((CATALOG_PREFIX, STORE_PREFIX)) or registry.rstrip(
        "/"
    ).endswith(".parquet")
    return TABLE if is_table else TEXT


@dataclass(frozen=True, kw_only=True)
class RunSettings:
    """Settings for a single sector run.

    Attributes:
        sector: The name of the run.
        query: A built-in sector (``biotech``, ``ict`` or ``all``) or a SQL file; defaults to ``sector``.
        publications: A Parquet path, ``table:NAME`` or ``store:FOLDER``.
        registry: Any source accepted for ``publications``, or a text file or directory.
        out_dir: Directory for the counts and the manifest; defaults to ``data/output``.
        cache_dir: Directory for the extract, the keys and the linked rows; defaults to ``data/processed``.
        separator: Field delimiter for a registry in ``text`` or ``multiline_text`` format.
        category_column: A column of the extract to group the counts by.
        registry_format: ``table``; ``text`` for files with a single layout; ``multiline_text`` if their quoted
            fields contain line breaks; or ``deliveries`` for files with mixed layouts. Defaults to
            ``table`` for catalog tables, stores and paths ending in ``.parquet``, otherwise ``text``.
        keep_namibia: Count country code NA instead of treating it as missing.
    """

    sector: str
    query: str = ""
    publications: str
    registry: str
    out_dir: str = DEFAULT_SETTINGS["out_dir"]
    cache_dir: str = DEFAULT_SETTINGS["cache_dir"]
    separator: str = "\t"
    category_column: str | None = None
    registry_format: str = ""
    keep_namibia: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "query", self.query or self.sector)
        for name in ("query", "publications", "registry", *DIRECTORY_SETTINGS):
            object.__setattr__(self, name, os.path.expanduser(getattr(self, name)))
        object.__setattr__(
            self,
            "registry_format",
            self.registry_format or infer_registry_format(self.registry),
        )
        if self.query not in BUILT_IN_SECTORS and not Path(self.query).suffix:
            raise ConfigError(
                f"The query '{self.query}' is neither one of {', '.join(BUILT_IN_SECTORS)} nor a SQL file"
            )
        if self.registry_format not in REGISTRY_FORMATS:
            raise ConfigError(
                f"The registry format must be one of {', '.join(REGISTRY_FORMATS)}"
            )

    @property
    def categories(self) -> list[str]:
        """The category column as a single-element list, or an empty list if unset."""
        return [self.category_column] if self.category_column else []


def load_config(path: str) -> dict[str, Any]:
    """Read a TOML, JSON or (if PyYAML is installed) YAML file on the submitting machine."""
    file = Path(path).expanduser()
    text = file.read_text(encoding="utf-8")
    if file.suffix == ".toml":
        return tomllib.loads(text)
    if file.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            f"Reading {path} needs PyYAML; TOML and JSON work without it"
        ) from error
    return yaml.safe_load(text) or {}


def resolve_sectors(
    config: Mapping[str, Any], name: str | None = None
) -> list[RunSettings]:
    """Resolve the settings for all ``sectors`` in a configuration, or only the one called ``name``.

    Sector values override ``defaults``, which override the built-in values. The sector name is appended
    to inherited directories, so that sectors never overwrite each other's outputs.
    """
    sectors = config.get("sectors") or {}
    if not sectors:
        raise ConfigError("The configuration defines no sectors")
    if name is not None and name not in sectors:
        raise ConfigError(
            f"Unknown sector '{name}'; the configuration has {', '.join(sectors)}"
        )
    resolved = [
        _resolve_sector_settings(sector, overrides or {}, config.get("defaults") or {})
        for sector, overrides in sectors.items()
    ]
    for dir_key in DIRECTORY_SETTINGS:
        if len({getattr(settings, dir_key).rstrip("/") for settings in resolved}) < len(
            resolved
        ):
            raise ConfigError(f"Two sectors have the same {dir_key}")
    return [settings for settings in resolved if name in (None, settings.sector)]


def _resolve_sector_settings(
    sector: str, overrides: Mapping[str, Any], defaults: Mapping[str, Any]
) -> RunSettings:
    known = {field.name for field in fields(RunSettings)} - {"sector"}
    unknown = sorted({*overrides, *defaults} - known)
    if unknown:
        raise ConfigError(
            f"Sector '{sector}' has unknown settings: {', '.join(unknown)}"
        )
    if not overrides.get("query"):
        raise ConfigError(f"Sector '{sector}' has no query")
    inherited = {**DEFAULT_SETTINGS, **defaults}
    inherited |= {
        dir_key: join_path(inherited[dir_key], sector) for dir_key in DIRECTORY_SETTINGS
    }
    return RunSettings(sector=sector, **{**inherited, **overrides})
