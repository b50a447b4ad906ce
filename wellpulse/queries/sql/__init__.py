"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Each ``<query>.sql`` uses the simplest approach, with range joins and whole-key windows. It shares
no code with the Spark implementation, so the two cross-check each other. ``${name}`` expands to
the subquery in ``shared/<name>.sql`` or ``<name>.sql``. Times named ``t`` are in microseconds.
"""

from importlib.resources import files
from string import Template


def load_statements() -> dict[str, str]:
    """Return the rendered SQL for each query that has a template, keyed by query name."""
    queries = _load_templates(files(__package__))
    templates = queries | _load_templates(files(__package__) / "shared")

    def render(name: str) -> str:
        template = templates[name]
        subqueries = {
            identifier: f"(\n{render(identifier)})"
            for identifier in template.get_identifiers()
        }
        return template.safe_substitute(subqueries)

    return {name: render(name) for name in sorted(queries)}


def _load_templates(directory) -> dict[str, Template]:
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    }
