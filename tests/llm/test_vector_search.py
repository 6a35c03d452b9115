"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from givesnap.llm import ann, exact_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def odd_rows(dim):
    flat = [0.5] * dim
    return [(700, None), (800, []), (900, [None] + flat[1:]), (1000, [float("nan")] + flat[1:]), (None, flat), (1100, flat[:2]), (1101, flat[:2])]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    made = [(i, [float(np.float32(x)) for x in centres[i % 12] + 0.3 * rng.normal(size=16)]) for i in range(620)]
    return made + [(i, made[100][1]) for i in range(620, 640)]  # copies of a query, all at distance 0


def ranked(found):
    out = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


def test_inner_products_equal_brute_force(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows + odd_rows(16)], SCHEMA)
    got = ranked(exact_search.top_inner_products(table, tile=50, block=3).collect())
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    for q in range(0, 620, 100):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:10]]
    assert got == {1100: [(1101, 2 * 512 * 512)]}  # short vectors meet their like


def test_large_components_stay_exact(spark):
    table = spark.createDataFrame([(0, [2e6, 1.0]), (1, [2e6, 2.0]), (2, [2e6, 1.5])], "vec_id long, embedding array<double>")
    assert ranked(exact_search.top_inner_products(table).collect())[0][0] == (1, (1024 * 2_000_000) ** 2 + 1024 * 2048)


def test_near_neighbours_recall_and_exact_distances(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows + odd_rows(16) + [(1200, [0.0] * 16)]], SCHEMA)
    got = ranked(ann.near_neighbours(table, list_rows=40).collect())
    whole = {i: np.array(v) for i, v in rows}
    hits = 0
    assert sorted(got) == list(range(0, 620, 100))
    for q, found in got.items():
        far = sorted((float(np.sqrt(((whole[q] - v) ** 2).sum())), i) for i, v in whole.items() if i != q)
        hits += len({i for i, _ in found} & {i for _, i in far[:10]})
        assert all(abs(np.sqrt(((whole[q] - whole[i]) ** 2).sum()) - s) < 1e-12 for i, s in found)
    assert hits >= 0.9 * 10 * len(got)
    assert [i for i, _ in got[100]] == list(range(620, 630))


def test_searches_over_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ann.near_neighbours(empty).count() == exact_search.top_inner_products(empty).count() == 0


def test_only_the_table_of_lists_is_broadcast(spark, rows):
    # Queries go to most lists; their copies outgrow a broadcast long before the queries themselves do.
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    plan = ann.near_neighbours(table, list_rows=40)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and all("rightHint=(strategy=broadcast)" in line for line in joins)
