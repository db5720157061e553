"""Distances between sources and their typical terms, against a plain computation."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stagewise.llm.divergence import distances, source_divergence


def plain(rows, least, top):
    text_of = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text_of(text))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: [c[t] for t in kept] for (la, s), c in counts.items() if la == lang}
        cost = lambda n: [1 + 1_000_000_000 * (x + 5) // (sum(n) + 5 * len(kept)) for x in n]
        priced, whole = {s: cost(n) for s, n in groups.items()}, cost([sum(x) for x in zip(*groups.values(), strict=True)])
        for s, p in priced.items():
            pairs = [(sum(abs(a - b) for a, b in zip(p, q, strict=True)), o) for o, q in priced.items() if o != s]
            terms = [(a - b, t) for a, b, n, t in zip(p, whole, groups[s], kept, strict=True) if n and a > b]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda r: (-r[0], r[1].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("part_terms", [3, 1000])
def test_equals_a_plain_computation(spark, part_terms):
    draw = np.random.default_rng(1)
    words = ["The", "the", "THE", "été", "É", "x-y", "z9z", "中文", "of", "a", "b", "c", "d1e", "_f"]
    rows = [("en" if i % 3 else None, f"s{i % 4}", " ".join(draw.choice(words, 1 + i % 9))) for i in range(120)]
    rows += [("de", "lone", None), ("de", None, "12 34"), ("de", "c", ""), ("en", "none", None), *rows[:3]]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, term string, n int")
    found = source_divergence(frame, least_docs=10, top=3, part_terms=part_terms)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 3)
    assert source_divergence(frame.limit(0)).count() == 0


def test_joint_tables_give_the_sum_of_all_differences():
    prices = np.random.default_rng(2).integers(1, 30, (700, 37)) ** 5
    want = np.abs(prices[:, :, None] - prices[:, None, :]).sum(0)
    assert (distances(prices, rows=100, columns=10) == want).all()
