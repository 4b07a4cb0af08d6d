"""From raw documents to the shards of a training set.

Toxic documents go first, then near duplicates and documents that hold
benchmark passages. What is left is mixed so that small sources gain, and
shuffled into shards of equal size. Each stage's result is written as Parquet
before the next one reads it.

All stages but the last keep the columns of the documents, whatever their names;
the last adds ``shard`` and ``slot``. Null and empty texts are neither toxic nor
contaminated; of the empty texts one stays, and null texts are only alike under
the same id. Of repeated rows one stays, until the mix repeats small sources. A
row with a null source counts to a source of its own. An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortforge.llm.common import read_table
from cohortforge.llm.decontamination import drop_contaminated
from cohortforge.llm.jobs import held_out
from cohortforge.llm.mixing import mix_sources, smoothed_weights
from cohortforge.llm.near_duplicates import drop_near_duplicates
from cohortforge.llm.sharding import shard_documents
from cohortforge.llm.toxicity import drop_toxic, train_toxicity
from cohortforge.session import ensure_checkpoint_location

SHARDS = 8


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def reject_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def reject_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document at least once; those of small sources more often, up to their target weight."""
    mixed = mix_sources(docs, smoothed_weights(docs, power=0.7), position=uuid.uuid4().hex, epoch=uuid.uuid4().hex)
    return mixed.select([f"`{c}`" for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix in a uniform random order, as ``shard`` and ``slot``."""
    return shard_documents(docs, SHARDS)


STAGES = [("toxicity", reject_toxic), ("near duplicates", reject_duplicates), ("decontamination", reject_benchmark),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; results lie in the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_location(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
