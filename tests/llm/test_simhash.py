"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from givesnap.llm import repeats, simhash
from givesnap.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lower.replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(500)]
    texts = [None, "", " \n ", "one", "One", "two words", "a b c", "A B\nC"]
    for _ in range(40):
        base = rng.choices(words, k=400)
        texts += [" ".join(base)] * 2
        for _ in range(3):
            other = list(base)
            other[rng.randrange(400)] = "changed"
            texts.append(" ".join(other))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    fps = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fp"] % 2**64 for r in got} == dict(enumerate(fps))
    links = [(i, j) for i in range(len(fps)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in got} == components(range(len(fps)), links)


def test_bit_planes_find_all_near_pairs_in_each_group():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 9, dtype=np.uint64)
    fps = np.concatenate([base[i % 9 : i % 9 + 1] ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, i % 6)))) for i in range(500)])
    cuts = [0, 1, 3, 70, 135, 400, 500]
    ends = np.concatenate([np.full(b - a, b) for a, b in zip(cuts, cuts[1:])])
    got = {(int(i), int(j)) for a, b in simhash.near_pairs(fps, ends, 3, words=7) for i, j in zip(a, b)}
    assert got == {(i, j) for i in range(500) for j in range(i + 1, ends[i]) if int(fps[i] ^ fps[j]).bit_count() <= 3}


def test_crowded_buckets_are_compared_tile_by_tile(spark):
    fps = [1 << i | 1 << j for i in range(20) for j in range(i)]
    frame = spark.createDataFrame([(f,) for f in fps], "fp long")
    found = connected_components(simhash.fingerprint_links(frame, radius=2, tile=16)).collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(fps, min(fps))


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == dict.fromkeys(range(201), 0) | {400: 400, 500: 400}
    assert connected_components(chain.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here now"), (1, "same text here now"), (2, "other words altogether there"), (None, "same text here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in simhash.without_near_duplicates(docs).collect()) == ["1", "2"]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids_leave_one_whole_text(spark):
    # Made-up texts, each long enough for its copies to count as repeated passages.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(80)) for name in ("ash", "birch", "cedar", "doum"))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (5, c), (4, c), (5, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = simhash.without_near_duplicates(docs)
    want = {(1, a), (None, b), (4, c), (5, d)}
    assert kept.count() == 4 and {tuple(r) for r in kept.collect()} == want
    left = repeats.deduplicated_texts(kept)
    assert left.count() == 4 and {tuple(r) for r in left.collect()} == want
