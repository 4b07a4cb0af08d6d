"""Session settings that suit the cohort and label jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

# Settings the jobs rely on: adaptive execution for skewed joins and partition
# coalescing, and UTC so that the zone-free timestamps are never shifted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cohortforge",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    On a cluster leave ``master`` unset so that the submitting environment
    decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_location(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is; the local fallback is for single-machine runs and tests.
    """
    found = checkpoint_location(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cohortforge-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` for several jobs: a reliable checkpoint when a folder is set, else a cache.

    A checkpoint cuts the lineage in the shared folder, so lost executors do
    not force recomputation; without one the rows are cached to memory and disk.
    """
    if checkpoint_location(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
