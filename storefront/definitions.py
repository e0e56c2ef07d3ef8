"""Reference implementations of each query in plain DuckDB SQL.

The files are in the ``sql`` directories next to the query modules. They favour clarity over
scalability and share no code with the Spark implementations, which the tests compare them against.
They read the raw tables by name, as well as the shared views in ``sources/views``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query name."""
    return {
        name: build_standalone_sql(query)
        for name, query in _read_sql_files("*/sql").items()
    }


def build_standalone_sql(query: str) -> str:
    """Prepend the shared views referenced by the query as CTEs."""
    ctes = [
        f"{name} AS (\n{build_standalone_sql(view_sql)})"
        for name, view_sql in _read_sql_files("sources/views").items()
        if re.search(rf"\b(FROM|JOIN) {name}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)\n" if ctes else query


def _read_sql_files(dir_pattern: str) -> dict[str, str]:
    paths = sorted(_PACKAGE_DIR.glob(f"{dir_pattern}/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
