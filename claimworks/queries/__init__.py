"""Named queries: entry points that run each operator and job against a folder of tables.

Each public function in these modules takes `(spark, folder)` and returns a DataFrame. Queries that
write data also take `output`, which defaults to a new folder under `spark.checkpoint.dir`. Where a
query can be expressed in SQL, `sql/<name>.sql` holds a DuckDB reference implementation, and the
tests compare the two results.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Load the DuckDB reference SQL for a named query. It expects views named after the tables.

    A first line of `-- with: a, b` includes the common table expressions (CTEs) defined in
    `sql/shared/a.sql` and `sql/shared/b.sql`.
    """
    return with_shared_sql(
        (resources.files(__name__) / "sql" / f"{name}.sql").read_text("utf-8")
    )


def with_shared_sql(statement: str) -> str:
    """Prepend the shared CTEs listed in the statement's leading `-- with:` directive, if any."""
    first_line, _, body = statement.partition("\n")
    if not first_line.startswith("-- with:"):
        return statement
    shared_dir = resources.files(__name__) / "sql" / "shared"
    cte_names = first_line.removeprefix("-- with:").replace(",", " ").split()
    ctes = ",\n".join(
        (shared_dir / f"{name}.sql").read_text("utf-8").strip() for name in cte_names
    )
    if body.startswith("WITH "):
        return f"WITH {ctes},\n{body.removeprefix('WITH ')}"
    return f"WITH {ctes}\n{body}"
