"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

The statements use the simplest approach, including brute force, so that they verify the Spark
plans independently. A ``$name`` placeholder expands to the subquery in ``parts/name.sql``.
"""

import re
from importlib.resources import files


def read_statement(name: str) -> str:
    """Return the reference SQL for the named query, with subquery placeholders expanded."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{read_statement('parts/' + match[1])})",
        template,
    )


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
