"""Phrase mining against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from stressorlens.llm import phrases
from stressorlens.llm.phrases import collocations

DOCS = "doc_id long, lang string, text string, phrase string, n int"
LOWER = {i: i + 32 for i in range(65, 91)}


def counted(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    words_of: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= least}
        longer: Counter = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        scored = []
        for p, a in often.items():
            if len(p) > 1 and 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words_of[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def invented() -> list[tuple]:
    """Texts of few words, so that phrases repeat; with odd white space, nulls and one long text."""
    rng = random.Random(8)
    words = ["The", "river", "Flow", "é", "漢字", "a", "b", "\x1cq", "of", "the river"]
    rows = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ". ", ",", "\n"])
                                                         for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    return [*rows, ("en", None), ("xx", ""), ("xx", " .\n"), ("en", "the river flow " * 20_000), rows[0]]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], DOCS).repartition(5)


def test_equals_plain_count(spark):
    rows = invented()
    for least, best in ((30, 2000), (5, 7)):
        found = collocations(frame(spark, rows), least=least, best=best).collect()
        assert sorted(tuple(r) for r in found) == counted(rows, least, best)


def test_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With hashes of three bits, most phrases share their fingerprint with others."""
    from pyspark import cloudpickle
    monkeypatch.setattr(phrases, "mixed", lambda values: (values & np.uint64(7)) << np.uint64(24))
    cloudpickle.register_pickle_by_value(phrases)
    try:
        rows = invented()[:200]
        assert sorted(tuple(r) for r in collocations(frame(spark, rows), least=5).collect()) == counted(rows, 5, 2000)
    finally:
        cloudpickle.unregister_pickle_by_value(phrases)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
