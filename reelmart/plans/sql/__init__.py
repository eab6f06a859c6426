"""DuckDB reference queries for the plans, written with plain joins and no optimization for scale.

The tests compare each plan against the SQL file of the same name. A file named `<plan>_without_keys` returns all
columns except the surrogate keys. The files in `shared` are CTEs used by several queries.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def crosscheck_names() -> set[str]:
    """Return the names of all reference queries."""
    return {
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    }


def crosscheck_sql(name: str) -> str:
    """Load a query with the shared CTEs it depends on, ready to run against views of the data directory's tables."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_FOLDER / "shared").iterdir()
    }
    used_ctes: dict[str, str] = {}

    def resolve_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in shared_ctes:
                definition = shared_ctes.pop(token)
                resolve_ctes(definition)
                used_ctes[token] = definition

    query = (_FOLDER / f"{name}.sql").read_text("utf-8")
    resolve_ctes(query)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{definition})" for cte_name, definition in used_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if used_ctes else query
