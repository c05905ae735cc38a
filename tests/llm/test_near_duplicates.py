"""Near-duplicate groups and benchmark search against brute force over small invented texts."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard_join
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.decontaminate import contaminated


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {id: shingles(text) for id, text in rows}
    root = {id: id for id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {id: (len(s), find(id)) for id, s in sets.items()}


def edited(rng, words, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("least_linked", [0, 1])
def test_groups_match_brute_force(spark, monkeypatch, least_linked):
    monkeypatch.setattr(jaccard_join, "LEAST_LINKED", least_linked)
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "ONE two", "Éa b c d e", "éa b c d e", "a" * 50_000]
    for group in range(4):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        texts += [edited(rng, base, rng.randrange(6)) for _ in range(40)]
        texts += [" ".join(base[rng.randrange(9):120 - rng.randrange(20)]) for _ in range(10)]
    texts += [" ".join(passage + [f"u{rng.random()}" for _ in range(100)]) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 5))
    docs = spark.createDataFrame([(id, t, "clash") for id, t in rows], "doc_id long, text string, set_id string")
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == expected(rows)


def test_null_ids_and_repeated_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (9, text)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()), key=str) == [
        (2, 3, 2), (2, 3, 2), (9, 3, 2), (None, 3, None)]
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_benchmark_items_are_found_whole_or_in_large_part(spark):
    rng = random.Random(5)
    filler = lambda n: [f"f{rng.randrange(10**6)}" for _ in range(n)]
    items = [(i, " ".join(filler(n))) for i, n in enumerate([1, 3, 5, 6, 9, 17, 40, 300])] + [(50, None), (51, ""), (52, "...")]
    docs = [(None, None), (0, ""), (1, " ".join(filler(5000)))]
    for id, text in items[:8]:
        docs.append((100 + id, " ".join(filler(3000)) + "\n" + text.upper() + ". " + " ".join(filler(3000))))
    words = items[6][1].split()
    docs += [(200, " ".join(words[:34])), (201, " ".join(words[:30]))]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100 + i, i) for i in range(8)] + [(200, 6)]
    assert contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame([], "item_id long, text string")).count() == 0
