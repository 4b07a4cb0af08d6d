"""Named source tables, file reads and user SQL.

A :class:`Source` maps OMOP table names to DataFrames, either from a folder of
Parquet files (``<root>/<name>.parquet``) or from a catalog namespace. Reads
are lazy, so filters and column choices of later steps reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.schemas import REQUIRED_COLUMNS, declared_schema, require_valid, schema_report


class Source:
    """The clinical tables a job reads.

    ``root`` is a folder holding ``<name>.parquet`` per table; ``namespace`` a
    catalog database holding tables by name. When both are set the namespace
    wins for tables it holds. ``overrides`` replaces single tables with given
    DataFrames, which is how a derived extract or a test table is passed in.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, layout: str = "{root}/{name}.parquet"):
        if root is None and namespace is None and not overrides:
            raise ValueError("a Source needs a root folder, a namespace or explicit tables")
        self.spark = spark
        self.root = root
        self.namespace = namespace
        self.layout = layout
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> "Source":
        """A copy of this source with some tables replaced."""
        return Source(self.spark, self.root, self.namespace, {**self._overrides, **tables}, self.layout)

    def table(self, name: str) -> DataFrame:
        """The named table; raises ``ValueError`` when it cannot be found."""
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = self._load(name)
        return self._cache[name]

    def _load(self, name: str) -> DataFrame:
        if self.namespace is not None and self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            return self.spark.table(f"{self.namespace}.{name}")
        if self.root is not None:
            path = self.layout.format(root=self.root, name=name)
            try:
                return self.spark.read.parquet(path)
            except AnalysisException as err:
                raise ValueError(f"unknown source table {name!r}: nothing at {path}") from err
        raise ValueError(f"unknown source table {name!r} in namespace {self.namespace!r}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def validate(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Schema report of the clinical tables; raises before any job runs if one fails."""
        names = list(tables) if tables is not None else list(REQUIRED_COLUMNS)
        found = {}
        for name in names:
            try:
                found[name] = self.table(name)
            except ValueError:
                continue
        return require_valid(schema_report(self.spark, found))


def scan_table(source: Source, name: str, namespace: str | None = None) -> DataFrame:
    """Read a named table from ``namespace``, or from the source's default place.

    Every stored row comes back as stored, repeats and NaN included.
    """
    if namespace is None:
        return source.table(name)
    if not source.spark.catalog.tableExists(f"{namespace}.{name}"):
        raise ValueError(f"unknown table {namespace}.{name}")
    return source.spark.table(f"{namespace}.{name}")


def read_file(spark: SparkSession, path: str, columns: list[str] | None = None, format: str = "parquet",
              table: str | None = None, **options: str) -> DataFrame:
    """Read a Parquet or CSV file, optionally only some columns.

    CSV files have a header row. When ``table`` names a known source table its
    declared schema is applied to CSV instead of inferring one. Any other
    format raises ``ValueError``.
    """
    fmt = format.lower()
    if fmt == "parquet":
        df = spark.read.options(**options).parquet(path)
    elif fmt == "csv":
        reader = spark.read.options(**{"header": "true", **options})
        if table is not None:  # columns go by their header name, in whatever order they are stored
            df = reader.csv(path)
            df = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared_schema(table)])
        else:
            df = reader.option("inferSchema", "true").csv(path)
    else:
        raise ValueError(f"unsupported file format {format!r}; use parquet or csv")
    return df.select(*columns) if columns is not None else df


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame] | Source | None = None,
            names: Iterable[str] | None = None) -> DataFrame:
    """Run SQL text over tables registered as temporary views under their names.

    ``tables`` is a mapping of name to DataFrame (cohorts, label tables) or a
    :class:`Source`, in which case ``names`` picks which source tables to register.
    """
    if isinstance(tables, Source):
        pick = list(names) if names is not None else list(REQUIRED_COLUMNS)
        mapping = {}
        for name in pick:
            try:
                mapping[name] = tables.table(name)
            except ValueError:
                continue
    else:
        mapping = dict(tables or {})
    own = {name: spark.table(name) for name in mapping
           if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, df in mapping.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:  # the plan is fixed by now; the caller's own views come back
        for name in mapping:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)
