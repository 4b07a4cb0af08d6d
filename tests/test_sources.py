"""Source reads, schema checks, stacking and sink round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortforge.sources import catalog, sinks, stacking
from cohortforge.sources.catalog import Source
from tables import frame, source, ts


def test_scan_and_unknown_table(spark, data_dir):
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    assert catalog.scan_table(src, "person").count() > 0
    with pytest.raises(ValueError):
        catalog.scan_table(src, "no_such_table").count()


def test_read_file_formats(spark, scratch_dir):
    df = frame(spark, "death", [dict(person_id=1, death_date=None), dict(person_id=1, death_date=None)])
    df.write.option("header", "true").csv(os.path.join(scratch_dir, "death_csv"))
    got = catalog.read_file(spark, os.path.join(scratch_dir, "death_csv"), format="csv", table="death")
    assert got.count() == 2 and dict(got.dtypes)["person_id"] == "bigint"
    with pytest.raises(ValueError):
        catalog.read_file(spark, scratch_dir, format="orc")


def test_schema_report_flags_missing_and_wrong_types(spark):
    src = source(spark)
    report = {(r.table_name, r.column_name): r.ok for r in src.validate().collect()}
    assert len(report) == 37 and all(report.values())
    bad = src.with_tables(person=spark.createDataFrame([(1, "x")], "person_id int, birth_datetime string"))
    with pytest.raises(ValueError):
        bad.validate()


def test_run_sql_over_registered_tables(spark):
    src = source(spark, person=[dict(person_id=1), dict(person_id=2)])
    assert catalog.run_sql(spark, "SELECT COUNT(*) AS n FROM person", src, ["person"]).collect()[0].n == 2


def test_union_tagged_keeps_rows_and_orders_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, a string")
    b = spark.createDataFrame([(2, 3.0)], "id bigint, b double")
    got = stacking.union_tagged({"first": a, "second": b})
    assert got.columns == ["outer_index", "id", "a", "b"] and got.count() == 3
    tupled = stacking.union_tagged({("k", 1): a}, key_names=("name", "part"))
    assert tupled.columns[:2] == ["name", "part"]
    assert stacking.union_tagged({"first": a}, drop_keys=True).columns == ["id", "a"]


def test_export_parquet_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out")
    df = spark.range(10)
    sinks.export_parquet(df, path, rows_per_file=3)
    assert spark.read.parquet(path).count() == 10
    with pytest.raises(Exception):
        sinks.export_parquet(df, path)
    sinks.export_parquet(spark.range(4), path, overwrite=True)
    assert spark.read.parquet(path).count() == 4


def test_replace_table_round_trip(spark):
    with pytest.raises(ValueError):
        sinks.replace_table(spark.range(3), "missing_namespace_for_test.t")
    sinks.ensure_namespace(spark, "sink_tests")
    first = frame(spark, "cohort", [dict(person_id=1, admit_date=ts(1), discharge_date=ts(2))])
    sinks.replace_table(first, "sink_tests.cohort")
    grown = spark.table("sink_tests.cohort").unionByName(
        frame(spark, "cohort", [dict(person_id=2, admit_date=ts(3), discharge_date=ts(4))]))
    stored = sinks.replace_table(grown, "sink_tests.cohort")
    assert stored.count() == 2 and dict(stored.dtypes)["admit_date"] == "timestamp_ntz"
    sinks.replace_table(spark.range(2), "sink_tests.cohort")
    assert spark.table("sink_tests.cohort").columns == ["id"]


def test_create_table_if_absent_keeps_existing(spark):
    sinks.ensure_namespace(spark, "sink_tests")
    sinks.create_table_if_absent(spark, "sink_tests.extract", spark.range(5))
    calls = []

    def build():
        calls.append(1)
        return spark.range(7)

    kept = sinks.create_table_if_absent(spark, "sink_tests.extract", build)
    assert kept.count() == 5 and not calls


def test_partitioned_replace(spark):
    sinks.ensure_namespace(spark, "sink_tests")
    df = spark.range(6).withColumn("part", F.col("id") % 2)
    assert sinks.replace_table(df, "sink_tests.parts", partition_by=["part"]).count() == 6
