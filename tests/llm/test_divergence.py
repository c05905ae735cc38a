"""Divergence of sources against brute force over small invented texts."""

import random
import re
from collections import Counter, defaultdict

from ledgerlens.llm.divergence import source_divergence


def expected(rows, min_docs=3, top=200):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang, source].update(words)
        docs[lang].update(set(words))
    out = set()
    for (lang, source), _ in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def rates(*counters):
            n = {t: sum(c[t] for c in counters) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}, n

        p, n = rates(groups[lang, source])
        f = lambda a, b: (a - b) ** 2 // b
        pairs = {}
        for (other_lang, other), words in groups.items():
            if other_lang == lang and other != source:
                q, _ = rates(words)
                pairs[other] = sum(f(p[t], q[t]) for t in kept)
        q, _ = rates(*(c for (other, _), c in groups.items() if other == lang))
        terms = {t: f(p[t], q[t]) for t in kept if n[t] and p[t] > q[t]}
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(values, key=lambda x: (-values[x], x.encode()))[:most]
            out |= {(lang, source, part, item, values[item], i) for i, item in enumerate(order, 1)}
    return out


def check(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    found = [tuple(r) for r in source_divergence(docs, **options).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, **options)


def test_matches_brute_force(spark):
    rng = random.Random(2)
    words = ["the", "The", "año", "ÀB", "àb", "日本", "x", "İ", "\U0001f600"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)]
    rows = [(rng.choice(["en", "fr"]), rng.choice("abcd"), " ".join(
        rng.choice(words[: rng.choice([9, 40, 159])]) for _ in range(rng.randrange(60)))) for _ in range(80)]
    rows += [(None, "a", "the x1y"), ("", None, "The"), ("", "a", "THE the"), (None, None, None), ("en", "silent", "12 3"),
             ("de", "a", "once"), ("de", "b", "twice twice"), ("fr", "a", "long " * 20_000)]
    check(spark, rows)
    check(spark, rows, top=7)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
