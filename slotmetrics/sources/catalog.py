"""Spark catalog views that expose a single version of a stored table to SQL users.

A view lists the exact directories of its version and moves to the next version with a single ``ALTER VIEW``.
Queries therefore see each commit atomically, and partition pruning still applies.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SOURCE = "slotmetrics.source"
_VERSION = "slotmetrics.version"


def register_version_view(
    spark: SparkSession,
    view_name: str,
    location: str,
    schema: StructType,
    version: int,
    data_dirs: Sequence[str],
) -> None:
    """Create a view over a table version's directories, or update the view if it points to another version."""
    if not all(part.isidentifier() for part in view_name.split(".")):
        raise ValueError(f"not a plain table name: {view_name!r}")
    query = _build_select_sql(location, schema, data_dirs)
    properties_clause = f"TBLPROPERTIES ('{_SOURCE}' = {_quote_sql_literal(location)}, '{_VERSION}' = '{version}')"
    if not spark.catalog.tableExists(view_name):
        spark.sql(f"CREATE VIEW {view_name} {properties_clause} AS {query}")
        return
    current_properties = dict(spark.sql(f"SHOW TBLPROPERTIES {view_name}").collect())
    if current_properties.get(_SOURCE) != location:
        raise ValueError(f"{view_name} exists and is not a view of {location}")
    if current_properties.get(_VERSION) != str(version):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
        spark.sql(f"ALTER VIEW {view_name} SET {properties_clause}")


def _build_select_sql(
    location: str, schema: StructType, data_dirs: Sequence[str]
) -> str:
    columns = ", ".join(
        f"CAST({f'`{field.name}`' if data_dirs else 'NULL'} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    if not data_dirs:
        return f"SELECT {columns} WHERE false"
    path_glob = f"{location}/{{{','.join(data_dirs)}}}".replace("`", "``")
    return f"SELECT {columns} FROM parquet.`{path_glob}` WITH (basePath {_quote_sql_literal(f'{location}/data')})"


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
