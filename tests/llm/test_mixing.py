"""Mixing sources at target weights."""

import math

import pytest

from cohortforge.llm import mixing
from cohortforge.llm.mixing import block_schedule, mix_sources, smoothed_weights

SCHEMA = "doc_id long, text string, source string, position string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"t{i}", "big", "p") for i in range(600)] + [(1000 + i, None, "small", None) for i in range(50)]
    rows += [(2000 + i, "x", None, None) for i in range(150)] + [(3000, "left out", "other", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_prefix_is_less_than_one_block_off_target(spark, docs):
    weights = spark.createDataFrame([("big", 5.0), ("small", 3.0), (None, 2.0), ("gone", 0.0)],
                                    "source string, weight double")
    out = mix_sources(docs, weights, block_rows=4, bucket_rows=40).toPandas().sort_values("position")
    assert out["position"].is_unique
    source = out["source"].fillna("none").tolist()
    assert set(source) == {"big", "small", "none"}
    target = {"big": 0.5, "small": 0.3, "none": 0.2}
    seen = dict.fromkeys(target, 0)
    for n, name in enumerate(source[:1150], start=1):
        seen[name] += 1
        if n % 4 == 0:
            assert all(abs(seen[s] - target[s] * n) < 4 for s in target)


def test_all_rows_are_read_before_any_source_starts_over_too_often(spark, docs):
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    out = mix_sources(docs, weights).toPandas()
    copies = out.groupby(["source", "doc_id"]).size()
    assert len(copies["big"]) == 600 and set(copies["big"]) == {1}
    assert len(copies["small"]) == 50 and set(copies["small"]) == {12}


def plain_schedule(weights: list[float], slots: int) -> list[int]:
    """Earliest deadline first among released blocks, slot by slot."""
    total, turns, plan = sum(weights), [0] * len(weights), []
    for slot in range(slots):
        released = [(math.ceil((turns[i] + 1) * total / w), i) for i, w in enumerate(weights)
                    if math.floor(turns[i] * total / w) <= slot]
        plan.append(min(released)[1])
        turns[plan[-1]] += 1
    return plan


@pytest.mark.parametrize("weights", [[1.0, 2.0], [0.0002, 0.3, 0.6998], [7.0, 5.0, 1.0, 4.0, math.pi]])
def test_no_source_drifts_from_its_weight(spark, weights):
    slots, total = 100_000 if len(weights) == 2 else 20_000, sum(weights)
    sources = [(chr(97 + i), w, math.ceil(slots * w / total)) for i, w in enumerate(weights)]
    plan = block_schedule(spark.createDataFrame(sources, "key string, weight double, blocks long")).toPandas()
    order = [ord(key) - 97 for key in plan.sort_values("slot")["key"]]
    assert order[:3000] == plain_schedule(weights, 3000)
    assert sorted(plan["slot"]) == list(range(sum(blocks for _, _, blocks in sources)))
    seen = [0] * len(weights)
    for n, pick in enumerate(order[:slots], start=1):
        seen[pick] += 1
        assert all(abs(count - w * n / total) < 1 for count, w in zip(seen, weights))


def test_blocks_grow_when_slots_run_out(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SLOTS", 20)
    out = mix_sources(docs, smoothed_weights(docs, 0.7)).toPandas()
    assert out["position"].is_unique and set(out["doc_id"]) == {r["doc_id"] for r in docs.collect()}


def test_columns_of_any_name_are_kept(spark):
    rows = spark.createDataFrame([(1, "t", "s", "first", 7, 0.5), (1, "t", "s", "second", 7, 0.5)],
                                 ["doc_id", "text", "source", "position", "epoch", "a.b"])
    out = mix_sources(rows, smoothed_weights(rows, 0.7), position="place", epoch="round")
    assert out.columns == [*rows.columns, "place", "round"]
    assert sorted(r["position"] for r in out.collect()) == ["first", "second"]


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert mix_sources(none, smoothed_weights(none, 0.7)).count() == 0
