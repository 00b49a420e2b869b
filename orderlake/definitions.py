"""Reference SQL for the queries, written in DuckDB's dialect against the tables of an archive.

The statements are in the ``sql`` directory next to each ``queries`` module. They favor obvious correctness
over scalability, and the tests validate the Spark jobs against them. An ``-- include: <package>/<name>``
directive expands to the contents of that file.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"-- include: (\w+/\w+)")


def load(name: str) -> str:
    """Load a SQL statement by name, such as ``reports/top_products``, and expand its includes."""
    package, statement = name.split("/")
    return expand_includes(
        files(f"orderlake.{package}")
        .joinpath("sql", f"{statement}.sql")
        .read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    return _INCLUDE_PATTERN.sub(lambda match: load(match[1]).rstrip(), sql)
