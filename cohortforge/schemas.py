"""Declared input schemas and the pre-flight check of source tables.

Each clinical table lists only the columns the cohort and label jobs read.
Types are Spark DDL names; ids are 64-bit integers and times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Required columns of the nine OMOP source tables, in the order they are checked.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "person": [("person_id", "bigint"), ("birth_datetime", "timestamp_ntz"),
               ("gender_concept_id", "bigint"), ("race_concept_id", "bigint")],
    "visit_occurrence": [("person_id", "bigint"), ("visit_concept_id", "bigint"),
                         ("visit_start_datetime", "timestamp_ntz"), ("visit_end_datetime", "timestamp_ntz")],
    "visit_detail": [("person_id", "bigint"), ("visit_detail_start_datetime", "timestamp_ntz"),
                     ("visit_detail_source_value", "string")],
    "death": [("person_id", "bigint"), ("death_date", "date")],
    "condition_occurrence": [("person_id", "bigint"), ("condition_concept_id", "bigint"),
                             ("condition_start_datetime", "timestamp_ntz")],
    "measurement": [("person_id", "bigint"), ("measurement_concept_id", "bigint"),
                    ("measurement_datetime", "timestamp_ntz"), ("unit_concept_id", "bigint"),
                    ("value_as_number", "double"), ("range_low", "double"), ("range_high", "double")],
    "observation": [("observation_id", "bigint"), ("person_id", "bigint"),
                    ("observation_datetime", "timestamp_ntz"), ("observation_concept_id", "bigint"),
                    ("observation_source_concept_id", "bigint"), ("observation_source_value", "string"),
                    ("value_as_string", "string"), ("value_as_number", "double"),
                    ("unit_source_value", "string")],
    "concept": [("concept_id", "bigint"), ("concept_name", "string"), ("invalid_reason", "string")],
    "concept_ancestor": [("ancestor_concept_id", "bigint"), ("descendant_concept_id", "bigint")],
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def declared_schema(table: str) -> T.StructType:
    """The declared schema of a source table, e.g. for reading CSV without inference."""
    return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in REQUIRED_COLUMNS[table]))


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column: expected type, stored type and whether it fits.

    Only the schemas are inspected, so no data is read. Names match ignoring
    case; any integer type is accepted where a bigint is expected.
    """
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        df = tables.get(table)
        found = {} if df is None else {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        for column, expected in columns:
            got = found.get(column.lower())
            ok = got is not None and (got == expected or (expected == "bigint" and got in _INTEGER_TYPES))
            rows.append((table, column, expected, got, int(ok)))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok bigint"
    return spark.createDataFrame(rows, schema)


class SchemaError(ValueError):
    """A source table lacks a required column or stores it with the wrong type."""


def require_valid(report: DataFrame) -> DataFrame:
    """Raise ``SchemaError`` listing the failing columns of a schema report."""
    bad = [f"{r.table_name}.{r.column_name} (expected {r.expected_type}, found {r.found_type})"
           for r in report.where("ok = 0").collect()]
    if bad:
        raise SchemaError("source tables do not fit: " + "; ".join(bad))
    return report
