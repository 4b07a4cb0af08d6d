"""Exact vector search and web archives, against plain versions."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cohortforge.llm.archives import read_archives, write_archives
from cohortforge.llm.vector_search import top_matches


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = {i: np.round(rng.normal(size=6), 1).tolist() for i in range(900)}
    rows |= {900 + i: rows[3] for i in range(40)}
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (None, [1.0] * 6), (2050, [])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>")
    found = top_matches(table, F.col("vec_id") % 50 == 0, k=5, shard_rows=200, block_rows=10).collect()
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in rows.items()}
    wanted = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert top_matches(table.limit(0), F.col("vec_id") % 50 == 0, k=5).count() == 0


def test_pages_survive_the_archive(spark, scratch_dir):
    draw = random.Random(1)
    html = [f"<p>{draw.random()}</p>" * draw.randint(1, 60) for _ in range(200)] + ["<b>same é</b>"] * 30 + [None, "", ""]
    rows = [(i, None if i % 7 == 0 else f"http://a.b/{i} x\n", text, "extra") for i, text in enumerate(html)]
    rows += [rows[205], (None, "http://n", "x" * 3_000_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    back = read_archives(write_archives(pages, f"{scratch_dir}/out")).collect()
    assert len(back) == len(rows)
    first = {}
    for page_id, _, text, _ in sorted(rows[:-2]):
        first.setdefault(text or "", page_id)
    responses = [r for r in back if r["record_type"] == "response"]
    assert {r["page_id"] for r in responses} == {*first.values(), None} and len(responses) == len(first) + 1
    for r in back:
        text = (html[r["page_id"]] or "") if r["page_id"] is not None else "x" * 3_000_000
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text.encode()), digest)
        assert r["refers_to"] == (None if r["record_type"] == "response" else first[text])
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == text.encode()


def test_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, f"{scratch_dir}/none")).count() == 0
