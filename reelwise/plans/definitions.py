"""Reference DuckDB queries for job results, loaded from the ``sql`` folders next to the jobs.

The statements favour clarity over performance and provide the expected results for tests. Each
declares its dependencies in a ``-- uses:`` line. Persona statements also need a ``persona_labels``
table mapping users to clusters, because SQL cannot reproduce the k-means cluster numbering.
"""

import re
from functools import cache
from importlib import resources

LABELS_TABLE = "persona_labels"


@cache
def _load_statements() -> dict[str, str]:
    folders = (
        resources.files("reelwise") / package / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, then its own name."""
    lines = re.findall(
        r"^-- uses: (.+)$", _load_statements().get(name, ""), re.MULTILINE
    )
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return [
        *dict.fromkeys(
            resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
        ),
        name,
    ]


def is_defined(name: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return name in _load_statements()


def is_standalone(name: str) -> bool:
    """Return whether the job has a reference SQL statement that needs only the input tables."""
    return is_defined(name) and LABELS_TABLE not in _resolve_dependencies(name)


def build_query(name: str) -> str:
    """Build a single query that returns the job's result with default settings."""
    cte_names = [
        cte_name for cte_name in _resolve_dependencies(name) if cte_name != LABELS_TABLE
    ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
