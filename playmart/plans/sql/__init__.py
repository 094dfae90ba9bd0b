"""Independent DuckDB SQL reference implementations that the tests use to verify each job's output.

The queries expect a view named after each source table and a session time zone of UTC.
A `$name` placeholder expands to the named query as a subquery.
"""

import re
from importlib.resources import files

_SHARED = "shared_definitions"


def _read_sql(name: str) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"({_read_sql(match[1])})", sql)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    filenames = (
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in filenames} - {_SHARED})


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to a query."""
    return f"{_read_sql(_SHARED)}\nSELECT * FROM (\n{query})"


def expected_sql(job_name: str) -> str:
    """Return a job's reference query, including the shared definitions."""
    return with_shared_definitions(_read_sql(job_name))
