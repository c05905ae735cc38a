"""Spelling variants against brute force over small invented words."""

import random
from collections import Counter

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import neighbours, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(counts, factor=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= factor * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LONG", 10)
    rng = random.Random(5)
    words = {"é" * 6, "é" * 7, "a" * 300, "a" * 20 + "b" + "a" * 279, "a" * 299, "a" * 10, "a" * 9, "a" * 11, "x", "xy", ""}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 12)))
        words.add(word)
        for _ in range(6):
            i, c = rng.randrange(len(word) + 1), rng.choice("abcé")
            words |= {word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:]}
    counts = {w: rng.choice([5, 6, 30, 40, 200, 1000, 6000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r[0]: tuple(r[1:]) for r in spelling_variants(table).collect()}
    assert found == expected(counts)


def test_words_of_whole_texts(spark):
    texts = [None, "", "123 short", "Árvore árvore ARVORE", "arvore_arvore" * 3, "long " * 5000 + "ending"] + ["Ending"] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    brute = Counter({"arvore": 3, "arvorearvore": 2, "ending": 3, "Árvore": 1, "árvore": 1})
    assert dict(word_counts(docs, min_count=1).collect()) == brute
    assert dict(word_counts(docs, min_count=3).collect()) == {"arvore": 3, "ending": 3}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).collect() == []
    assert neighbours(spark.createDataFrame([(None,), ("single",), ("single",)], "word string")).collect() == []
