"""Reference SQL definitions of the queries, for validating Spark results against a second engine.

Each package stores them in its `sql` directory, one file per query, written in DuckDB's dialect against the raw
tables. Within a file, `$name` references another definition as a subquery.
"""

import re
from pathlib import Path


def get_statement(name: str) -> str:
    """Return the SQL definition of `name` with all references expanded."""
    files = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise KeyError(f"expected one SQL definition called {name}, found {len(files)}")
    return expand_references(files[0].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each `$name` in `sql` with its definition as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{get_statement(match[1])})", sql)
