"""Edge cases: large concept sets, session zones, stray newlines, column order, and borrowed view names."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from cohortforge import Cohort, Source, jobs
from cohortforge.functions.text import is_plain_decimal
from cohortforge.operators.concepts import expand_concepts
from cohortforge.operators.neutrophils import NEUTROPHIL_SEEDS, neutrophil_count
from cohortforge.plans.cohorts import key_hash
from cohortforge.plans.reports import outcome_prevalence
from cohortforge.sources.catalog import read_file, run_sql


def test_a_joined_concept_set_gives_the_same_neutrophil_counts(spark, data_dir):
    source = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    ids = expand_concepts(source.table("concept"), source.table("concept_ancestor"), NEUTROPHIL_SEEDS)
    fetched = neutrophil_count(source.table("measurement"), [r.concept_id for r in ids.collect()])
    joined = neutrophil_count(source.table("measurement"), ids)
    assert joined.exceptAll(fetched).isEmpty() and fetched.exceptAll(joined).isEmpty() and not joined.isEmpty()


@pytest.mark.parametrize("job", [jobs.neutropenia_lab, jobs.hyperkalemia_lab])
def test_lab_labels_do_not_depend_on_the_fetch_limit(spark, data_dir, monkeypatch, job):
    folder = os.path.join(data_dir, "sf0.001")
    usual = job(spark, folder).collect()
    monkeypatch.setattr("cohortforge.plans.labs.DEFAULT_MAX_IDS", 1)
    assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, usual))


def test_key_hash_keeps_times_apart_on_the_day_clocks_change(spark):
    rows = [(1, datetime(2021, 3, 14, hour, 30), datetime(2021, 3, 20)) for hour in (2, 3)]
    df = spark.createDataFrame(rows, "person_id long, admit_date timestamp_ntz, discharge_date timestamp_ntz")
    found = {}
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found[zone] = [r[0] for r in df.select(key_hash(Cohort(df))).collect()]
    assert len(set(found["UTC"])) == 2 and found["UTC"] == found["America/New_York"]


def test_a_number_with_a_newline_is_not_plain(spark):
    df = spark.createDataFrame([("5.2",), ("5.2\n",)], "v string")
    assert [r[0] for r in df.select(is_plain_decimal(df["v"])).collect()] == [True, False]


def test_prevalence_of_an_empty_table_is_zero(spark):
    df = spark.createDataFrame([], "a_label int")
    assert outcome_prevalence(df).first()["n_positive"] == 0


def test_csv_columns_go_by_name(spark, data_dir, scratch_dir):
    stored = spark.read.parquet(os.path.join(data_dir, "sf0.001", "death.parquet")).limit(50)
    stored.select(*reversed(stored.columns)).write.csv(f"{scratch_dir}/death", header=True)
    found = read_file(spark, f"{scratch_dir}/death", format="csv", table="death")
    assert sorted(map(str, found.collect())) == sorted(map(str, stored.select(*found.columns).collect()))


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("cohort")
    assert run_sql(spark, "SELECT count(*) AS n FROM cohort", {"cohort": spark.range(7)}).first()["n"] == 7
    assert spark.table("cohort").count() == 3
    spark.catalog.dropTempView("cohort")
