"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each statement is a file in the ``sql`` folder next to the corresponding code. The directive
``{{name argument}}`` expands to the statement ``name`` in parentheses, with ``{{it}}`` in that
statement replaced by the argument. Jobs never run this SQL.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def load_statement(name: str, argument: str = "") -> str:
    """Load the named SQL statement, substitute its argument and expand its includes."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8").replace("{{it}}", argument))


def expand_includes(sql: str) -> str:
    """Recursively replace include directives with the statements they reference."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(*match.groups())})", sql
    )
