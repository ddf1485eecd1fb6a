"""Reference SQL definitions for job and report outputs.

Each ``.sql`` file lives next to the code it describes and defines the expected result as simply as
possible. Queries use the DuckDB dialect, read from views named after the tables and assume default
parameters. Tests compare the Spark output against them; they never run in production.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` reference into a subquery."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", path.read_text()
    )
