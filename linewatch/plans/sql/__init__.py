"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each `<query>.sql` is a single SELECT over the recorded tables and the views in `shared_views.sql`.
"""

from importlib.resources import files


def get_reference_sql(query_name: str) -> str | None:
    """Return the full reference SQL for a query with default arguments, or None if it has none."""
    sql_file = files(__name__) / f"{query_name}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(select_sql: str) -> str:
    """Build a complete statement by prepending the shared views to a SELECT."""
    views_sql = (files(__name__) / "shared_views.sql").read_text("utf-8")
    return f"{views_sql}SELECT * FROM (\n{select_sql})"
