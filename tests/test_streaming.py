"""Streaming jobs resume after a stop and end with the batch result."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortforge import jobs
from cohortforge.plans import cohorts, labs
from cohortforge.plans.flowsheets import NAME_COPIES, extract_flowsheets, vocabulary_names
from cohortforge.operators import concepts
from cohortforge.sources import sinks
from cohortforge.sources.catalog import Source
from cohortforge.streaming import jobs as streaming
from tables import ts


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, one per arrival."""
    n = df.count()
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_i", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1] + bounds + [float("inf")]
    for i in range(parts):
        chunk = ordered.where((F.col("_i") > edges[i]) & (F.col("_i") <= edges[i + 1])).drop("_i")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return n


def _multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_flowsheet_stream_resumes_without_loss(spark, data_dir, scratch_dir):
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    arrivals = os.path.join(scratch_dir, "arrivals")
    _split(spark, src.table("observation"), arrivals, 4)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    schema = src.table("observation").schema
    first = streaming.read_stream(spark, arrivals + "/*", schema, max_files_per_trigger=1)
    q = streaming.stream_flowsheet_extract(first, src.table("concept"), out, chk, available_now=False)
    q.processAllAvailable()
    q.stop()
    again = streaming.read_stream(spark, arrivals + "/*", schema, max_files_per_trigger=1)
    streaming.run_to_end(lambda: streaming.stream_flowsheet_extract(again, src.table("concept"), out, chk))
    batch = extract_flowsheets(src.table("observation"), src.table("concept"))
    assert _multiset(spark.read.parquet(out)) == _multiset(batch)


def test_table_never_shows_superseded_rows(spark, scratch_dir):
    """Visits made up for the test: a late one joins two admissions that the table already shows."""
    visit = "person_id bigint, visit_start_datetime timestamp_ntz, visit_end_datetime timestamp_ntz, visit_concept_id bigint"
    person = spark.createDataFrame([(1,)], "person_id bigint")
    arrivals, folder = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    sinks.ensure_namespace(spark, "streamed")
    shown = []
    for batch in ([(1, ts(1), ts(3), 9201), (1, ts(5), ts(8), 9201)], [(1, ts(3), ts(5), 9201)]):
        spark.createDataFrame(batch, visit).coalesce(1).write.mode("append").parquet(arrivals)
        stream = streaming.read_stream(spark, arrivals, spark.read.parquet(arrivals).schema)
        streaming.run_to_end(lambda: streaming.stream_admission_merge(stream, person, folder, "streamed.joined"))
        shown.append(sorted(tuple(r)[1:] for r in spark.table("streamed.joined").collect()))
    assert shown == [[(ts(1), ts(3)), (ts(5), ts(8))], [(ts(1), ts(8))]]


def test_flowsheet_stream_spreads_a_common_concept_when_names_are_many(spark, data_dir, monkeypatch):
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    unmapped = F.lit(0)
    rows = src.table("observation").withColumn("observation_source_concept_id", unmapped.cast("bigint"))
    whole = _multiset(extract_flowsheets(rows, src.table("concept")))
    monkeypatch.setattr(concepts, "MAX_LOOKUP_BYTES", 1)
    names = vocabulary_names(src.table("concept"))
    assert names.where("_name_key = 0").select("_copy").distinct().count() == NAME_COPIES
    assert _multiset(extract_flowsheets(rows, src.table("concept"), names=names)) == whole
    assert _multiset(extract_flowsheets(rows, src.table("concept"))) == whole


def test_lab_stream_matches_batch(spark, data_dir, scratch_dir):
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    arrivals = os.path.join(scratch_dir, "arrivals")
    _split(spark, src.table("measurement"), arrivals, 3)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    spec = labs.HYPERKALEMIA
    for _ in range(2):
        stream = streaming.read_stream(spark, arrivals + "/*", src.table("measurement").schema, 1)
        streaming.run_to_end(lambda: streaming.stream_lab_normalize(
            stream, src.table("concept"), src.table("concept_ancestor"), spec.seeds, spec.conversions, out, chk))
    assert _multiset(spark.read.parquet(out)) == _multiset(labs.measured_values(src, spec))


def test_admission_stream_replaces_superseded_rows(spark, data_dir, scratch_dir):
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    arrivals = os.path.join(scratch_dir, "arrivals")
    _split(spark, src.table("visit_occurrence").orderBy(F.rand(7)), arrivals, 5)
    folder = os.path.join(scratch_dir, "admissions")
    schema = src.table("visit_occurrence").schema
    first = streaming.read_stream(spark, arrivals + "/*", schema, max_files_per_trigger=1)
    sinks.ensure_namespace(spark, "streamed")
    table = "streamed.admissions"
    q = streaming.stream_admission_merge(first, src.table("person"), folder, table, full_every=2, available_now=False)
    q.processAllAvailable()
    q.stop()
    assert _multiset(spark.table(table)) == _multiset(cohorts.admission_cohort(src))
    spark.sql(f"DROP VIEW {table}")  # a restart without new visits publishes the table again
    again = streaming.read_stream(spark, arrivals + "/*", schema, max_files_per_trigger=2)
    streaming.run_to_end(lambda: streaming.stream_admission_merge(again, src.table("person"), folder, table,
                                                                full_every=2))
    assert _multiset(spark.table(table)) == _multiset(cohorts.admission_cohort(src))


@pytest.mark.parametrize("stopped", [3, 4])
def test_batch_stopped_before_its_rows_are_in_place_is_replayed(spark, data_dir, scratch_dir, stopped):
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    visits = cohorts.eligible_visits(src.table("visit_occurrence"), src.table("person"))
    parts = [visits.where(F.pmod(F.xxhash64("visit_occurrence_id"), F.lit(stopped + 1)) == i)
             for i in range(stopped + 1)]
    folder = os.path.join(scratch_dir, f"replay-{stopped}")
    for number, part in enumerate(parts):
        streaming.store_admissions(part, number, folder, full_every=2)
    shutil.rmtree(os.path.join(folder, "admissions", f"batch={stopped}"))  # as a stop within an overwrite leaves it
    streaming.store_admissions(parts[stopped], stopped, folder, full_every=2)
    assert _multiset(streaming.read_admissions(spark, folder)) == _multiset(cohorts.admission_cohort(src))


def test_job_called_again_adds_only_new_arrivals(spark, data_dir, scratch_dir):
    source, folder = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "lab-job")
    src = Source(spark, root=os.path.join(data_dir, "sf0.001"))
    for table in ("concept", "concept_ancestor"):
        src.table(table).write.parquet(f"{source}/{table}.parquet")
    late = F.col("measurement_id") % 2 == 0
    rows = src.table("measurement")
    rows.where(~late).write.parquet(f"{source}/measurement.parquet")
    first = jobs.stream_lab_normalize(spark, source, folder).count()
    rows.where(late).write.mode("append").parquet(f"{source}/measurement.parquet")
    both = jobs.stream_lab_normalize(spark, source, folder)
    assert 0 < first < both.count()
    assert _multiset(both) == _multiset(labs.measured_values(src, labs.HYPERKALEMIA))


def test_lab_stream_joins_a_concept_set_too_large_to_list(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(streaming, "DEFAULT_MAX_IDS", 1)
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.stream_lab_normalize(spark, folder, os.path.join(scratch_dir, "large-set"))
    assert _multiset(rows) == _multiset(labs.measured_values(Source(spark, root=folder), labs.HYPERKALEMIA))
