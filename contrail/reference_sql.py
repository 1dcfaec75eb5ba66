"""Reference SQL that states what a query returns, used to test the Spark jobs.

Each query with a plain-SQL statement of its result keeps it in a ``.sql``
file beside the module that implements it. The SQL is written for DuckDB over
the input tables registered as views under their own names; some statements
take ``{parameter}`` placeholders, replaced by the given values.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str, **params) -> str:
    """Text of ``<package>/<name>.sql`` with any ``{placeholders}`` filled."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text
