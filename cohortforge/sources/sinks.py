"""Writing results: Parquet exports and named tables.

Named tables are views of a fresh folder under their namespace. Replacing one is
a single change of the view in the catalog, also when its columns change, so a
reader sees either the old rows or the new ones, never a half-written table, and
a table can be replaced by rows computed from itself.
Earlier folders are left in place for the owner of the namespace to clean.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType


def export_parquet(df: DataFrame, path: str, overwrite: bool = False, rows_per_file: int = 1_024_000,
                   partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet files of at most ``rows_per_file`` rows each.

    Executors write their partitions in parallel. An existing path raises
    unless ``overwrite``.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _split(name: str) -> tuple[str, str]:
    parts = name.rsplit(".", 1)
    if len(parts) != 2 or not all(parts):
        raise ValueError(f"table name {name!r} must be qualified as namespace.table")
    return parts[0], parts[1]


def _require_namespace(spark: SparkSession, namespace: str) -> str:
    if not spark.catalog.databaseExists(namespace):
        raise ValueError(f"destination namespace {namespace!r} does not exist")
    return spark.catalog.getDatabase(namespace).locationUri.rstrip("/")


def ensure_namespace(spark: SparkSession, namespace: str, root: str | None = None) -> str:
    """Create ``namespace`` if missing, in a new folder under ``root`` (default: the warehouse).

    Returns the namespace's location.
    """
    if not spark.catalog.databaseExists(namespace):
        base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        location = f"{base}/{namespace}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    return spark.catalog.getDatabase(namespace).locationUri.rstrip("/")


def _write_version(df: DataFrame, location: str, table: str, partition_by: Sequence[str] | None) -> str:
    path = f"{location}/{table}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _point(df: DataFrame, name: str, path: str, how: str) -> DataFrame:
    """Let ``name`` show the rows at ``path``, with the columns and types of ``df``."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                        if isinstance(f.dataType, AtomicType) else f"`{f.name}`" for f in df.schema.fields)
    df.sparkSession.sql(how.format(name=name) + f" AS SELECT {columns} FROM parquet.`{path}`")
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Create or replace the table ``namespace.table`` with the rows of ``df``.

    The rows are written in full first; only then does the table name move to
    them. A missing namespace raises ``ValueError`` before anything is written.
    Returns the stored table.
    """
    spark = df.sparkSession
    namespace, table = _split(name)
    location = _require_namespace(spark, namespace)
    path = _write_version(df, location, table, partition_by)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # a table that something else made cannot become a view in place
    return _point(df, name, path, "CREATE OR REPLACE VIEW {name}")


def create_table_if_absent(spark: SparkSession, name: str, build: DataFrame | Callable[[], DataFrame],
                           partition_by: Sequence[str] | None = None) -> DataFrame:
    """The table ``name``, created from ``build`` only when no table of that name exists.

    An existing table is left untouched and returned, and a callable ``build``
    is then never called, so a costly extract is computed once.
    """
    namespace, table = _split(name)
    location = _require_namespace(spark, namespace)
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        return spark.table(name)
    df = build() if callable(build) else build
    path = _write_version(df, location, table, partition_by)
    return _point(df, name, path, "CREATE VIEW IF NOT EXISTS {name}")
