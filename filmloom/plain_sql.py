"""Load the DuckDB SQL reference queries that the tests compare job output against.

Each statement is stored in the ``sql`` folder of its job's package and reads the raw tables as
views. A ``{{name}}`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


@cache
def statement_paths(*other_folders: Path) -> dict[str, Path]:
    """Map statement names to paths for this library and the packages in ``other_folders``."""
    folders = (SQL_LIBRARY_DIR, *other_folders)
    return {
        path.stem: path for folder in folders for path in folder.glob("*/sql/*.sql")
    }


def load_sql(name: str, *other_folders: Path) -> str:
    """Load the statement ``name``, recursively inlining the statements it references."""
    sql = statement_paths(*other_folders)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1], *other_folders)})", sql
    )
