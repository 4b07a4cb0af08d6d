"""Clinical rows that contradict the patient's record.

A row conflicts when its patient is unknown, when it lies before the patient's
birth or after the last recorded death, or when it ends before it starts. A
missing value conflicts with nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.sources.catalog import Source

# The checked tables, each with the columns of a row's start and, where it has one, its end.
CHECKED_TABLES = {
    "visit_occurrence": ("visit_start_datetime", "visit_end_datetime"),
    "visit_detail": ("visit_detail_start_datetime", "visit_detail_end_datetime"),
    "death": ("death_date", None),
    "condition_occurrence": ("condition_start_datetime", "condition_end_datetime"),
    "measurement": ("measurement_datetime", None),
    "observation": ("observation_datetime", None),
}
CONFLICTS = ("unknown_person", "before_birth", "after_death", "end_before_start")


def conflicting_rows(source: Source, table: str) -> DataFrame:
    """The rows of ``table`` with at least one conflict, unchanged, and the names of their ``conflicts``.

    Patients are reduced to one row each (birth and last death), so no clinical
    row is repeated.
    """
    start, end = CHECKED_TABLES[table]
    births = source.table("person").groupBy("person_id").agg(F.to_date(F.min("birth_datetime")).alias("_birth"))
    deaths = source.table("death").groupBy("person_id").agg(F.max("death_date").alias("_death"))
    people = births.withColumn("_known", F.lit(True)).join(deaths, "person_id", "full")
    rows = source.table(table)
    day = F.to_date(F.col(f"_row.{start}"))
    tests = [F.col("person_id").isNotNull() & F.col("_known").isNull(), day < F.col("_birth"), day > F.col("_death"),
             F.col(f"_row.{end}") < F.col(f"_row.{start}") if end else F.lit(False)]
    named = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in zip(CONFLICTS, tests)]))
    return (rows.select(F.struct("*").alias("_row"), "person_id").join(people, "person_id", "left")
            .select("_row.*", named.alias("conflicts")).where(F.size("conflicts") > 0))


def conflict_report(source: Source, found: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and conflicts per table, given each table's conflicting rows.

    ``n_conflicting`` counts a row once, whatever the number of its conflicts.
    ``n_end_before_start`` is NULL for tables whose rows have no end.
    """
    parts = []
    for table, rows in found.items():
        counts = [F.count_if(F.array_contains("conflicts", name)).alias(f"n_{name}") for name in CONFLICTS]
        if CHECKED_TABLES[table][1] is None:
            counts[-1] = F.lit(None).cast("long").alias(f"n_{CONFLICTS[-1]}")
        conflicts = rows.agg(F.lit(0).cast("long").alias("n_rows"), *counts, F.count("*").alias("n_conflicting"))
        total = source.table(table).agg(F.count("*").alias("n_rows"))
        parts.append(conflicts.unionByName(total, allowMissingColumns=True).withColumn("table_name", F.lit(table)))
    names = ["n_rows", *[f"n_{name}" for name in CONFLICTS], "n_conflicting"]
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(*[F.sum(n).alias(n) for n in names]))
