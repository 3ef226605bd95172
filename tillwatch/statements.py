"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each statement is in the `sql` directory next to its job and reads the raw tables as views. It is
written for clarity, not speed, and serves as an independent check of the Spark job. A
`-- uses: a, b` directive includes other statements as CTEs under their own names.
"""

import functools
import re
from pathlib import Path


@functools.cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_sql_statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
