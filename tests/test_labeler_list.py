"""The list of labelers counts each concept set as a plain walk over the vocabulary does."""

from __future__ import annotations

from cohortforge import jobs
from cohortforge.plans.diagnoses import DIAGNOSIS_SPECS


def test_concept_counts_match_a_plain_walk(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    listed = jobs.list_labelers(spark, source).collect()
    assert sorted(row["position"] for row in listed) == list(range(1, 21))
    counts = {row["labeler_id"]: row["concept_count"] for row in listed}

    retired = {r["concept_id"]: r["invalid_reason"] is not None
               for r in spark.read.parquet(f"{source}/concept.parquet").collect()}
    links = spark.read.parquet(f"{source}/concept_ancestor.parquet").collect()
    for spec in DIAGNOSIS_SPECS:
        seeds = {int(s) for s in spec.seeds}
        below = {r["descendant_concept_id"] for r in links if r["ancestor_concept_id"] in seeds}
        assert counts[spec.labeler_id] == len((seeds & retired.keys()) | {c for c in below if retired.get(c) is False})
    assert counts["age"] is None
