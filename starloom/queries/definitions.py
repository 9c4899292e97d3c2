"""DuckDB reference queries that define the expected job results independently of Spark."""

from importlib import resources

_SQL_DIR = resources.files("starloom.queries") / "sql"
_SHARED_VIEWS_FILE = "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to make a query self-contained."""
    return f"{(_SQL_DIR / _SHARED_VIEWS_FILE).read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Map job names to complete queries over views named after the archived tables."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name != _SHARED_VIEWS_FILE
    }
