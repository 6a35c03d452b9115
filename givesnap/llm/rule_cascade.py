"""Reject poor texts by a cascade of rules that starts with the most profitable one.

Each rule is timed on a sample of the texts, which also shows what it rejects.
The rule that rejects most per second comes first, then the one that rejects most
per second of what is left, and so on. A text leaves the cascade at the first rule
that rejects it. The order only decides how much work is done: a text is kept if
no rule rejects it, whichever comes first.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm.tables import read

WHITE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
#: Texts that the rules are timed on.
SAMPLE = 2000
#: A text needs so many words, and no more than this share of them in repeated passages of three words.
FEWEST_WORDS, MOST_REPEATED = 50, 0.5


@dataclass(frozen=True)
class Measured:
    """A text as UTF-8 bytes, with what every text is measured by."""

    raw: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        return self.n_words < FEWEST_WORDS or self.n_repeat_words > MOST_REPEATED * self.n_words


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    again = np.array([seen[r] > 1 for r in runs])
    return int((np.r_[again, False, False] | np.r_[False, again, False] | np.r_[False, False, again]).sum())


def measured(text: str | None) -> Measured:
    """Count a text's words, their characters, symbols, lines that equal an earlier one, and repeated words."""
    raw = (text or "").encode()
    words = raw.split()  # at ASCII white space, unlike str.split
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return Measured(
        raw,
        len(words),
        len(text or "") - len(raw) + len(raw.translate(None, WHITE)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measured], bool]


def _lines(m: Measured) -> list[bytes]:
    return [line.strip() for line in m.raw.split(b"\n") if line.strip()]


def _share(found: int, of: int) -> float:
    return found / of if of else 0.0


#: Words that only serve to insult, in English, German, French and Spanish.
INSULTS = (
    "asshole", "bastard", "bitch", "cretin", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "worthless",
    "arschloch", "dummkopf", "schwachkopf", "trottel", "connard", "crétin", "débile", "imbécile", "salaud", "stupide",
    "cabrón", "estúpido", "gilipollas", "idiota", "imbécil", "pendejo",
)
_INSULT = re.compile(rb"(?<![a-z\x80-\xff])(?:" + "|".join(INSULTS).encode() + rb")s?(?![a-z\x80-\xff])")
_LOUD = re.compile(rb"(?<![^\s])[^\sa-z]*[A-Z]{2}[^\sa-z]*(?![^\s])")
_LETTERLESS = re.compile(rb"(?<![^\s])[^\sA-Za-z\x80-\xff]+(?![^\s])")

#: The usual signs of text that is not prose; shares are of words, or of lines that hold a word.
RULES = (
    Rule("words too short or long", lambda m: not 2.5 <= _share(m.word_chars, m.n_words) <= 12),
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("repeated lines", lambda m: m.n_dup_lines > 0.3 * len(_lines(m))),
    Rule("shouting", lambda m: len(_LOUD.findall(m.raw)) > 0.3 * m.n_words),
    Rule("words without letters", lambda m: len(_LETTERLESS.findall(m.raw)) > 0.2 * m.n_words),
    Rule("list items", lambda m: sum(line.startswith((b"-", b"*", "•".encode())) for line in _lines(m)) > 0.9 * len(_lines(m))),
    Rule("cut lines", lambda m: sum(line.endswith((b"...", "…".encode())) for line in _lines(m)) > 0.3 * len(_lines(m))),
    Rule("insults", lambda m: _INSULT.search(m.raw.lower()) is not None),
)


def profitable_order(patterns: Counter[int], seconds: Sequence[float]) -> list[int]:
    """Rule numbers, each the one that rejects most per second of what the earlier ones leave.

    patterns: how many texts are rejected by just the rules whose bits are set.
    Rules that reject nothing more come last, the fastest first.
    """
    left, order, rest = Counter(patterns), [], set(range(len(seconds)))
    while rest:
        gain = {r: sum(n for p, n in left.items() if p >> r & 1) for r in rest}
        best = max(rest, key=lambda r: (gain[r] / max(seconds[r], 1e-9), -seconds[r], -r))
        order.append(best)
        rest.remove(best)
        left = Counter({p: n for p, n in left.items() if not p >> best & 1})
    return order


def ordered_rules(texts: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> list[Rule]:
    """The rules in the order to apply them in, from about `sample` of the texts (column text)."""

    def timed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for m in map(measured, frame["text"]):
                if not m.base_failed:
                    pattern, seconds = 0, []
                    for i, rule in enumerate(rules):
                        start = time.perf_counter()
                        pattern |= rule.rejects(m) << i
                        seconds.append(time.perf_counter() - start)
                    rows.append((pattern, seconds))
            yield pd.DataFrame(rows, columns=["pattern", "seconds"])

    share = min(1.0, sample / max(texts.count(), 1))
    found = texts.select("text").sample(share, seed=1).mapInPandas(timed, "pattern long, seconds array<double>")
    cost = [F.sum(F.get("seconds", F.lit(i))).alias(f"s{i}") for i in range(len(rules))]
    rows = found.groupBy("pattern").agg(F.count("*").alias("n"), *cost).collect()
    seconds = [sum(r[f"s{i}"] for r in rows) for i in range(len(rules))]
    return [rules[i] for i in profitable_order(Counter({r["pattern"]: r["n"] for r in rows}), seconds)]


VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"


def verdict(text: Column, rules: Sequence[Rule]) -> Column:
    """A struct of the text's measures, base_failed, kept, and rejected_by: the first of the rules to reject it.

    A text that fails the base limits is rejected by `base` and never reaches
    the rules. A null text is an empty one.
    """

    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for m in map(measured, texts):
            by = "base" if m.base_failed else next((r.name for r in rules if r.rejects(m)), None)
            rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.base_failed, by is None, by))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in VERDICT.split(", ")])

    return F.pandas_udf(judged, VERDICT)(text)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", verdict(F.col("text"), ordered_rules(docs)).alias("v"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return found.select("doc_id", *(f"v.{c}" for c in columns))
