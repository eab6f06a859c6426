"""DuckDB cross-check queries that compute a corpus report, or its leading columns, independently of the operators."""

from importlib.resources import files


def load_crosscheck_sql(name: str) -> str:
    """Load the named SQL query. It expects the tables of a data folder as views with the same names."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
