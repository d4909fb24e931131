"""Reference SQL (DuckDB dialect) that defines each exact job's result independently of Spark.

The files are in a `sql` folder next to the jobs. A first line such as `-- uses: clean_trips`
declares the other statements that a statement reads as tables.
"""

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    folders = (files("escale") / package / "sql" for package in ("plans", "streaming"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def names() -> list[str]:
    """List all statement names. A statement that defines a whole job is named after that job."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]


def load(name: str) -> str:
    """Build a self-contained query over a data folder's tables, with dependencies as CTEs."""
    ctes = (
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
