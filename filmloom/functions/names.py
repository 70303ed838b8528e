"""Helpers for quoting and sanitizing column names and for building typed literals."""

import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def quoted(name: str) -> str:
    """Backtick-quote ``name`` so that a dot, as in ``rating_0.5``, is not read as field access."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column named ``name``, treating special characters literally."""
    return col(quoted(name))


def typed_lit(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def sanitize_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Return a mapping from unique snake_case column names to the original keys.

    Column names are case-insensitive in Spark and most databases, so keys that differ only in case
    or punctuation are disambiguated with a numeric suffix.
    """
    used_names = set(taken)
    name_to_key = {}
    for key in sorted(keys):
        base_name = (
            re.sub(r"[^a-z0-9]+", "_", key.lower().replace("(s)", "s")).strip("_")
            or "key"
        )
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        name_to_key[name] = key
    return name_to_key
