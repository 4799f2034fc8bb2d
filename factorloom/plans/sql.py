"""DuckDB reference queries over the market tables, used to validate the results of the Spark jobs.

Each ``.sql`` file in this package is a single SELECT, written for clarity rather than scale. A
``-- uses: a, b`` directive lists other files to include as CTEs. ``${a}`` inlines the full statement
for file ``a``, so that it can run against tables defined by the enclosing SELECT.
"""

from pathlib import Path
from string import Template

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in query.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_ctes(dependency.strip(), ctes)
    template = Template(query)
    ctes[name] = template.substitute(
        {key: build_statement(key) for key in template.get_identifiers()}
    )
