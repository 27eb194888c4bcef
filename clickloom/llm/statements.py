"""DuckDB queries for the corpus results that can be expressed in SQL."""

from importlib.resources import files

from clickloom.plain_sql import load_sql


def load_corpus_sql(name: str) -> str:
    """Load the query from this package's ``sql/<name>.sql``."""
    return load_sql(name, files(__package__) / "sql")
