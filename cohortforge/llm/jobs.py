"""Ready-made jobs over a source folder's documents, pages and embeddings; each takes (spark, source_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.archives import read_archives, write_archives
from cohortforge.llm.common import read_table, whole_text
from cohortforge.llm.decontamination import find_benchmark_passages
from cohortforge.llm.mixing import mix_sources, smoothed_weights
from cohortforge.llm.near_duplicates import near_duplicates
from cohortforge.llm.personal_data import find_personal_data
from cohortforge.llm.credentials import secret_report
from cohortforge.llm.quality import score_quality, train_quality
from cohortforge.llm.sharding import shard_documents
from cohortforge.llm.tokens import count_tokens
from cohortforge.llm.toxicity import score_toxicity, train_toxicity
from cohortforge.llm.vector_search import top_matches
from cohortforge.session import ensure_checkpoint_location


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reading order of a training mix in which small sources gain: weights are row counts to the power 0.7."""
    docs = read_table(spark, source_dir, "documents")
    return mix_sources(docs, smoothed_weights(docs, power=0.7)).select(
        "position", "doc_id", "source", "epoch", F.octet_length(whole_text()).cast("long").alias("n_bytes"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into 8 shards of equal row counts."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    sized = docs.select("doc_id", "text", (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
                        F.crc32(whole_text()).alias("text_crc32"))
    return shard_documents(sized, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def found_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, source_dir, "documents"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and where to cut those over a context of 1,024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, source_dir, "documents"), path, budget=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "cut")


def held_out(parts: int = 5, part: int = 0) -> Column:
    """One of so many parts of the documents, by their id, whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents")
    model = train_toxicity(docs, read_table(spark, source_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, by a model that learned from two thirds of the labels."""
    docs, apart = read_table(spark, source_dir, "documents"), held_out(3, 1)
    model = train_quality(docs, read_table(spark, source_dir, "labels").where(~apart))
    return score_quality(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared checkpoint folder, and read the archives back."""
    folder = f"{ensure_checkpoint_location(spark)}/archives-{uuid.uuid4().hex}"
    pages = read_table(spark, source_dir, "pages")
    return read_archives(write_archives(pages, folder)).drop("payload")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best matches by inner product for every fiftieth vector."""
    return top_matches(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    found = find_benchmark_passages(read_table(spark, source_dir, "documents"),
                                    read_table(spark, source_dir, "benchmark"))
    return found.where(F.size("leaks") > 0)
