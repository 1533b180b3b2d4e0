"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries are written for clarity, using the window functions, pairwise joins and whole-group aggregates that
the jobs avoid. Tests compare each job against the SQL file of the same name. A file may reference other files'
results as tables by declaring them as dependencies on `-- uses:` lines.
"""

import re
from importlib import resources


def _load_statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", _load_statement(name), re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return a self-contained reference query for the job `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statement(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
