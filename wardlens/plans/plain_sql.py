"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each ``.sql`` file is named after the result it computes. A ``-- uses: a, b`` line declares its
dependencies on other files.
"""

import re
from pathlib import Path


def load_sql_queries(*extra_dirs: Path) -> dict[str, str]:
    """Map each result name to a self-contained SQL statement that depends only on the source tables."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", sql_by_name[name], re.MULTILINE)),
        )
        return [
            *dict.fromkeys(
                cte for dep in direct_deps for cte in resolve_dependencies(dep)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        cte_definitions = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {cte_definitions}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
