"""Small hand-made OMOP tables for edge cases.

All patients, visits and results here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source

SCHEMAS = {
    "person": "person_id bigint, gender_concept_id bigint, year_of_birth bigint, birth_datetime timestamp_ntz, "
              "race_concept_id bigint",
    "visit_occurrence": "visit_occurrence_id bigint, person_id bigint, visit_concept_id bigint, "
                        "visit_start_datetime timestamp_ntz, visit_end_datetime timestamp_ntz, visit_source_value string",
    "visit_detail": "visit_detail_id bigint, person_id bigint, visit_detail_start_datetime timestamp_ntz, "
                    "visit_detail_end_datetime timestamp_ntz, visit_detail_source_value string",
    "death": "person_id bigint, death_date date",
    "condition_occurrence": "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, "
                            "condition_start_datetime timestamp_ntz",
    "measurement": "measurement_id bigint, person_id bigint, measurement_concept_id bigint, "
                   "measurement_datetime timestamp_ntz, value_as_number double, unit_concept_id bigint, "
                   "range_low double, range_high double",
    "observation": "observation_id bigint, person_id bigint, observation_concept_id bigint, "
                   "observation_datetime timestamp_ntz, value_as_number double, value_as_string string, "
                   "observation_source_value string, observation_source_concept_id bigint, unit_source_value string",
    "concept": "concept_id bigint, concept_name string, invalid_reason string",
    "concept_ancestor": "ancestor_concept_id bigint, descendant_concept_id bigint",
    "cohort": "person_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz",
}


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    """A time in January 2022 (day 32 and up roll into February)."""
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second,
                                                  microseconds=micro)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def source(spark: SparkSession, **tables: list[dict]) -> Source:
    """A source whose tables are the given rows; absent tables are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS if name != "cohort"}
    return Source(spark, overrides=frames)


def cohort(spark: SparkSession, rows: list[tuple]) -> Cohort:
    return Cohort(spark.createDataFrame(rows, SCHEMAS["cohort"]))


def vocabulary(concepts: list[tuple], ancestors: list[tuple] = ()) -> dict:
    return {"concept": [dict(concept_id=c, concept_name=n, invalid_reason=r) for c, n, r in concepts],
            "concept_ancestor": [dict(ancestor_concept_id=a, descendant_concept_id=d) for a, d in ancestors]}
