"""Structured Streaming jobs over arriving OMOP rows.

* :func:`stream_flowsheet_extract` and :func:`stream_lab_normalize` are
  row-wise: each arriving row maps to its output rows, which the Parquet file
  sink appends exactly once (its commit log and the source offsets live in the
  checkpoint folder).
* :func:`stream_admission_merge` keeps the admission cohort current. A late
  visit can extend an admission or join two. Each micro-batch writes its own
  merged intervals to a folder named for the batch, and reading merges what the
  batches hold. Merging intervals again changes nothing, so earlier batches are
  never touched: a batch that is stopped half-way and replayed replaces only
  its own folder. Every some batches, one also takes in all that came before,
  so that reading stays cheap. After each batch the merged cohort is published
  as a named table, which moves to the new rows in one step, so readers of the
  table never see a row that a later visit has superseded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortforge.operators.concepts import DEFAULT_MAX_IDS, bounded_rows, expand_concepts, isin_ids
from cohortforge.operators.intervals import merge_intervals
from cohortforge.operators.units import Conversion, accepted_units, normalize_units
from cohortforge.plans.cohorts import eligible_visits
from cohortforge.plans.flowsheets import extract_flowsheets, vocabulary_names
from cohortforge.sources.sinks import replace_table

DEFAULT_FULL_EVERY = 50
"""Every so many batches, one takes in all earlier ones."""


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, output_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Start the append to Parquet: everything available then stop, or run on with back-to-back micro-batches."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", output_path)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_flowsheet_extract(observations: DataFrame, concept: DataFrame, output_path: str, checkpoint_path: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append the flowsheet extract of arriving observations to Parquet at ``output_path``.

    ``concept`` is read as a static table; the result over all arrivals equals
    the batch extract of the whole table.
    """
    extract = extract_flowsheets(observations, concept, names=vocabulary_names(concept))
    return _start(extract, output_path, checkpoint_path, available_now)


def stream_lab_normalize(measurements: DataFrame, concept: DataFrame, ancestor: DataFrame, seeds: tuple[int, ...],
                         conversions: tuple[Conversion, ...], output_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append arriving lab rows in their standard unit to Parquet at ``output_path``.

    The concept set is expanded once from the static vocabulary; re-sent rows
    are kept, as in the batch normalization.
    """
    rows = bounded_rows(expand_concepts(concept, ancestor, seeds), DEFAULT_MAX_IDS)
    kept = measurements.where(F.col("unit_concept_id").isin(accepted_units(conversions)))
    if rows is None:
        listed = expand_concepts(concept, ancestor, seeds).select(F.col("concept_id").alias("measurement_concept_id"))
        kept = kept.join(listed, "measurement_concept_id", "left_semi").select(*measurements.columns)
    else:
        kept = kept.where(isin_ids(F.col("measurement_concept_id"), [r.concept_id for r in rows]))
    return _start(normalize_units(kept, conversions), output_path, checkpoint_path, available_now)


def _read_state(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """Stored intervals that together hold all visits so far, or of the batches earlier than ``before``.

    The last batch may still be incomplete, so the rows start from the last
    full batch before it.
    """
    try:
        state = spark.read.parquet(f"{folder}/admissions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        state = state.where(F.col("batch") < before)
    last = state.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    full = state.where((F.col("full") == "true") & (F.col("batch") < last)).agg(F.max("batch")).first()[0]
    return state if full is None else state.where(F.col("batch") >= full)


def _merged(intervals: DataFrame) -> DataFrame:
    return merge_intervals(intervals.select("person_id", "admit_date", "discharge_date"), ["person_id"],
                           "admit_date", "discharge_date")


def store_admissions(batch: DataFrame, batch_id: int, folder: str, full_every: int = DEFAULT_FULL_EVERY) -> None:
    """Store a batch of eligible visits under its number, replacing only what an earlier try of it wrote.

    ``batch`` holds ``person_id, visit_start_datetime, visit_end_datetime``.
    """
    rows = batch.groupBy("person_id", F.col("visit_start_datetime").alias("admit_date")).agg(
        F.max("visit_end_datetime").alias("discharge_date"))
    full = batch_id > 0 and batch_id % full_every == 0
    if full:
        earlier = _read_state(batch.sparkSession, folder, before=batch_id)
        if earlier is not None:
            rows = rows.unionByName(earlier.select(rows.columns))
        rows = _merged(rows)
    rows.write.mode("overwrite").parquet(f"{folder}/admissions/batch={batch_id}/full={str(full).lower()}")


def stream_admission_merge(visits: DataFrame, person: DataFrame, folder: str, table: str,
                           full_every: int = DEFAULT_FULL_EVERY, available_now: bool = True) -> StreamingQuery:
    """Keep the admission cohort ``table`` (``namespace.table``) current as visits arrive.

    ``folder`` holds the intervals of each batch and the stream's checkpoint,
    which belong together. Eligibility and merging are those of the batch
    cohort; ``person`` is a static table. The table is also published at the
    start, from what the folder holds, so it exists before the first visit
    arrives and after a restart without new visits.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        store_admissions(batch, batch_id, folder, full_every)
        replace_table(read_admissions(batch.sparkSession, folder), table)

    replace_table(read_admissions(visits.sparkSession, folder), table)
    eligible = eligible_visits(visits, person).select("person_id", "visit_start_datetime", "visit_end_datetime")
    writer = eligible.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(take_in)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """The admission cohort merged from the batches in ``folder``: ``person_id, admit_date, discharge_date``."""
    state = _read_state(spark, folder)
    if state is None:
        return spark.createDataFrame([], "person_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz")
    return _merged(state)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed everything available."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
