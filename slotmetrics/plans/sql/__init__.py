"""Independent DuckDB SQL reference queries for each job's output with default arguments.

Each ``<job>.sql`` reads the input tables by name. A ``{{name}}`` placeholder expands to the contents of
``terms/name.sql``, a SQL fragment shared by several jobs.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return a fully expanded SQL statement for each job, keyed by job name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): _expand_sql_template(file) for file in sql_files
    }


def _expand_sql_template(file) -> str:
    terms_dir = files(__name__) / "terms"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_template(terms_dir / f"{match[1]}.sql"),
        file.read_text("utf-8"),
    )
