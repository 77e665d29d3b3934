"""DuckDB SQL reference implementations of the deterministic jobs.

The queries favour clarity over scalability and share no code with the Spark jobs; the tests compare
their results. In a SQL file, ``{name}`` includes ``name.sql`` as a subquery, and ``$source`` is the
input table: the accounts table, unless the file was included as ``{name: table}``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{(\w+)(?:: (\w+))?\}")


def has_statement(name: str) -> bool:
    """Return whether the named SQL file exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str, source: str = "bronze_accounts") -> str:
    """Load a SQL file and expand its placeholders into one statement over the input table views."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1], match[2] or source)})",
        template.replace("$source", source),
    )
