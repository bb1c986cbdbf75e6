"""Reference SQL definitions of the named queries, in DuckDB's dialect.

Definitions favor simplicity over scalability and are used to validate the Spark jobs. Each is stored
in the ``sql`` directory of its query's package and reads the input tables by name. ``${other}``
includes another definition as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_definition_files() -> dict[str, Path]:
    """Return the SQL file paths keyed by definition name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement."""
    return expand_includes(list_definition_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` in ``sql`` with that definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
