"""Collocations against a direct count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from givesnap.llm import collocations as C


def brute_force(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    parts[p[i : i + size]] = max(parts[p[i : i + size]], a)
        found = []
        for p, a in phrases.items():
            if 100 * parts[p] >= 100 * a:
                continue
            s, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    words = ["a", "B", "b\x01", "été", " x", "of", "The", "new", "york", "z" * 60, "\x00"]
    gaps = [" ", "  ", "\t", " ", " ", ". ", "\n", "!", "\r\n", ","]
    text = lambda n: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randrange(60))) for _ in range(120)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("de", text(5000))] + [("en", "new york new york new york")] * 50


@pytest.mark.parametrize("sizes", [{}, {"range_bytes": 700, "counted": 90}])
@pytest.mark.parametrize("least", [2, 7])
def test_equals_direct_count(spark, sizes, least):
    rows = made_up(least)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    got = sorted(tuple(r) for r in C.collocations(docs, least, 40, **sizes).collect())
    assert got == brute_force(rows, least, 40)


def test_no_rows(spark):
    docs = spark.createDataFrame([("en", None)], "lang string, text string")
    assert C.collocations(docs).count() == C.collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, left, right = 10**16 + 1, 10**17 - 3, 10**16 + 7, 10**17 - 11
    df = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert df.select(C.score(*(F.col(c) for c in "anlr"))).first()[0] == 1000 * a * n // (left * right)
