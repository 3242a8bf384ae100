"""Reference SQL definitions of the queries, used to validate results with DuckDB.

Each package stores its definitions in its `sql` directory. They favour clarity over speed and
refer to the input tables by name. `${name}` inlines another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"{len(paths)} SQL definitions are named {name}")
    return expand_references(paths[0].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each `${name}` with that definition as a parenthesized subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
