"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

`<name>.sql` implements the query of that name, over views named after the tables in a data
directory. `${name}` includes another statement as a subquery. The statements in `steps` are shared
fragments, and each documents which relation the including statement must define.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Check whether a query has reference SQL. Approximate, random and ML queries do not."""
    return _SQL_DIR.joinpath(f"{name}.sql").is_file()
