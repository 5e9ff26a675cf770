"""Reference SQL queries for job outputs, stored in a `sql` folder next to each job's code.

They target DuckDB and favor clarity over scalability. Tests compare job results against them.
"""

from importlib.resources import files


def statement(package: str, name: str) -> str:
    """Return the contents of `scorebook/<package>/sql/<name>.sql`."""
    return (files("scorebook") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
