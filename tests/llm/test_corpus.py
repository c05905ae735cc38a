"""Vectors, quality, mixing, token files and the stages together, on small rows made up for the tests."""

import random
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hamming_search, mixing, quality_rules, token_files
from ledgerlens.llm.staging import new_folder


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 32)).astype("f4")
    x[500:1500] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(4000, None), (4100, [0.0] * 32), (4200, [float("nan")] * 32), (4300, [None] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in hamming_search.nearest(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    assert set(got) == set(range(0, 3000, 100)) and all(sorted(g) == list(range(1, 11)) for g in got.values())
    x = x.astype(float)
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        assert all(abs(distance[i] - s) < 1e-12 for s, i in found.values()) and sorted(found.values()) == [found[k] for k in range(1, 11)]
        hits += len({i for _, i in best} & {i for _, i in found.values()})
    assert hits >= 0.9 * 10 * len(got)
    few = hamming_search.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == sorted([1, 2], key=lambda i: ((x[i] - x[0]) ** 2).sum())
    assert hamming_search.nearest(table.where("vec_id >= 4000"), F.col("vec_id") > 0).count() == 0


def test_codes_within_a_radius_are_all_retrieved():
    codes = np.random.default_rng(0).integers(0, 256, (2000, 4), dtype=np.uint8)
    apart = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in (0, 2, 9, 14, 32):
        assert hamming_search.within(codes, codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_rules_learn_to_tell_texts_apart(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("aeiourst"), 6))
    good = [" ".join(word() for _ in range(60)) + "." for _ in range(150)]
    bad = [" | ".join(word() for _ in range(60)) for _ in range(75)] + [" ".join([word()] * 60) for _ in range(75)]
    texts = [t for pair in zip(good, bad) for t in pair] + [None, ""]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(0, None), (None, 1)], "doc_id long, quality int")
    found = quality_rules.score_quality(docs, labels, F.col("doc_id") % 3 != 0).select("doc_id", "score").collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 300]
    assert np.mean([(r.score > 0.5) == (r.doc_id % 2 == 0) for r in held]) > 0.95
    assert {r.score for r in quality_rules.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_mixture_meets_its_targets(spark):
    rows = [(i, "ab"[i % 10 < 3], ["x", "y", None][i % 3], i % 7 + 1) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    want = {"source": {"a": 0.4, "b": 0.6}, "lang": {"x": 0.5, "y": 0.3, None: 0.2}}
    targets = {c: spark.createDataFrame(list(t.items()), f"{c} string, target double") for c, t in want.items()}
    drawn = mixing.sample_mixture(docs, ("source", "lang"), targets=targets).toPandas()
    assert set(drawn["doc_id"]) < set(range(6000)) and drawn["doc_id"].is_unique
    drawn["mass"] = drawn["n_tokens"] * drawn["weight"]
    for c, target in want.items():
        for value, share in target.items():
            rows = drawn[c].isna() if value is None else drawn[c] == value
            assert drawn.loc[rows, "mass"].sum() / drawn["mass"].sum() == pytest.approx(share, abs=0.03)
    assert mixing.sample_mixture(docs.limit(0), ("source", "lang")).count() == 0


def test_topics_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", "en"), (3, "a b a", "en"), (None, "c", "de")]
    found = mixing.with_topics(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(r.n_tokens for r in found) == [0, 0, 1, 3]


def test_topics_of_a_rare_language_follow_its_own_mean(spark):
    # English groups: two topics, and one written in the words of the rare language.
    say = lambda lang, i: f"{'der und zu ' * 4}{['alpha', 'beta'][i % 2]}" if lang == "de" else ["the of in alpha", "the of in beta", "der und zu der und zu"][i % 3]
    rows = [(i, "en", say("en", i)) for i in range(12000)] + [(i, "de", say("de", i)) for i in range(20000, 20004)]
    found = mixing.with_topics(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    topics = {r.text: r.topic for r in found.select("text", "topic").distinct().collect()}
    assert len({topics[say("de", 0)], topics[say("de", 1)]}) == 2


def test_stage_output_meets_target_shares_without_weights(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, "s", lang, f"w{i % 5} w{i % 3} x y") for i, lang in enumerate(["en"] * 16000 + ["es"] * 2400 + ["pt"] * 600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    kept = corpus_pipeline.mixed(spark, docs, "")
    counts = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    want = {"en": 16000 ** mixing.POWER, "es": 2400 ** mixing.POWER, "pt": 600 ** mixing.POWER}
    for lang, mass in want.items():
        assert counts[lang] / sum(counts.values()) == pytest.approx(mass / sum(want.values()), rel=0.04)
    assert sum(counts.values()) == pytest.approx(mixing.KEEP * len(rows), rel=0.02)


def test_words_are_encoded_once_beside_any_mark():
    from tokenizers import Tokenizer

    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    plain, encode, draw = Tokenizer.from_str(definition), token_files.Encoder(definition), random.Random(1)
    encode("A house, a house. A house!")
    assert " house" in encode
    # Made-up texts of parts that pre-tokenizers treat differently.
    parts = ["a", "B", "é", "ª", "÷", "ā", "中", "\u0301", "1", "²", " ", "  ", "\n", "\n\n", "\t", "\r", ",", ".", "'", "'s", "'ll",
             "!", "-", "_", "<|endoftext|>", "\u00a0", "\u3000", " the", " and", "🙂", "\x00", "\x1c", "\x85"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_long_texts_are_encoded_in_small_batches(spark, monkeypatch):
    def rows_of_batches(_):
        def run(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pylist([{"n_docs": len(batch)}], types)
        return run

    types = token_files._TYPES
    monkeypatch.setattr(token_files, "_encode", rows_of_batches)
    docs = spark.range(40, numPartitions=1).selectExpr("id as doc_id", "repeat('word ', 200000) as text")
    folder = new_folder(docs, "test-batches")
    token_files.write_tokens(docs, folder, token_files.default_tokenizer())
    sizes = [r.n_docs for r in spark.read.parquet(folder).select("n_docs").collect()]
    assert sum(sizes) == 40 and max(sizes) <= 10


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = token_files.default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = ["Hello  world\n\n  x", None, "", " a   b ", "it's 12 o'clock <|endoftext|> é　ü \x1c z", "word " * 3000, "!!", "same", "same"]
    rows = [(7 * i - 9, t) for i, t in enumerate(texts)] + [(-9, "again"), (None, "no id")]
    folder = new_folder(spark.range(1), "test-tokens")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), folder, path)
    found = token_files.read_entries(spark, folder).orderBy("start").collect()
    ids = {t: plain.encode(t or "", add_special_tokens=False).ids + [token_files.END] for _, t in rows}
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r.doc_id, r.n_tokens) for r in found] == [(i, len(ids[t])) for i, t in want]
    assert [r.start for r in found] == np.cumsum([0] + [len(ids[t]) for _, t in want])[:-1].tolist()
    assert all(token_files.lookup(spark, folder, i).tolist() == ids[t] for i, t in rows[1:9])
    assert token_files.lookup(spark, folder, 10**6) is None


def test_entries_are_found_by_the_index():
    texts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 1, 4, 2)]
    entries = lambda **other: next(token_files._entries([pa.RecordBatch.from_pylist([token_files._block(0, 0, [None, 5, 5, 9], texts) | other], token_files._TYPES)])).to_pylist()
    assert [(r["doc_id"], r["at"], r["n_tokens"]) for r in entries()] == [(None, 0, 3), (5, 3, 1), (5, 4, 4), (9, 8, 2)]
    extents = np.array([[0, 2], [0, 2]], "<u8").tobytes()
    assert [(r["at"], r["n_tokens"]) for r in entries(extents=extents)] == [(0, 3), (0, 2), (4, 4), (0, 2)]
    with pytest.raises(ValueError, match="misses id"):
        entries(fingerprints=bytes(8))


def test_perfect_hash_fills_every_slot_once():
    for n in (0, 1, 2, 5, 3000):
        keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
        seeds, slots = token_files.perfect_hash(keys)
        assert sorted(slots.tolist()) == list(range(n))


def test_stages_keep_columns_and_take_odd_rows(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (10**6, "", "en", None, 0), (3, "a b", None, "src1", 3), (3, "a b", None, "src1", 3)], docs.schema)
    kept = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.schema.names == docs.schema.names
    # The mixture repeats documents of scarce groups, but no stage makes new ones.
    assert 0 < kept.distinct().count() < docs.count() + 4
    assert kept.subtract(docs.unionByName(odd)).count() == 0
