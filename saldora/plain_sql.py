"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` directory, next to the corresponding Spark code.
They favor clarity over speed, and the tests compare the Spark results against them. A statement
declares its dependencies with a line of the form ``-- uses: first, second``.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return all SQL statements by name, with their dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                n for dep in direct_deps for n in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]}\n)"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
