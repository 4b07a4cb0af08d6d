"""Helpers that several training-data operators share."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortforge.session import ensure_checkpoint_location


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_location(df.sparkSession)
    return df.checkpoint(eager=True)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few computed rows, as a literal in the plan; ``schema`` is the DDL of one row."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def row_hash(df: DataFrame, seed: int | str) -> Column:
    """A hash of the whole row; rows that share it are equal, but for columns of map type."""
    kept = [F.col(f"`{f.name}`") for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(F.lit(seed), *kept)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only some texts at a time are copied into Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], list[tuple]]], schema: str) -> DataFrame:
    """``doc_id`` and what a Python function makes of each whole text; null counts as empty.

    ``start`` runs once in each task and returns the function, so that what it
    loads or caches serves all of the task's texts. The function turns a batch
    of texts into one tuple each; ``schema`` is the DDL of the tuple's columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in in_parts(batches):
            made = work([text or "" for text in batch.column(1).to_pylist()])
            columns = list(zip(*made)) or [()] * (len(target) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, field.type) for values, field in zip(columns, list(target)[1:]))],
                schema=target)

    rows = docs.select("doc_id", "text")
    full = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}"
    target = to_arrow_schema(StructType.fromDDL(full))
    return rows.mapInArrow(run, full)


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, all columns kept, for which a Python function of the whole text is true."""
    text = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in in_parts(batches):
            yield batch.filter(pa.array(work([t or "" for t in batch.column(text).to_pylist()]), pa.bool_()))

    numbered = docs.toDF(*map(str, range(len(docs.columns))))  # Spark can't send columns with a dot in their name
    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)
