"""Year-pruned reads, labels along the account tree, similar names, numbered features."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.account_tree import merge_label_sources
from ledgerlens.operators.encoding import learn_value_map, number_values
from ledgerlens.operators.similar_names import similar_names
from ledgerlens.plans import classification, jobs, lines, preparation
from tests.conftest import assert_same_rows


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


@pytest.mark.parametrize("query, sql", [
    (jobs.scan_period, jobs.SCAN_PERIOD_SQL),
    (preparation.drop_immaterial, preparation.DROP_IMMATERIAL_SQL),
    (preparation.similar_account_names, preparation.SIMILAR_ACCOUNT_NAMES_SQL),
    (lines.encode_features, lines.ENCODE_FEATURES_SQL),
    (classification.merge_label_sources, classification.MERGE_LABEL_SOURCES_SQL),
])
def test_matches_sql(spark, sf001, query, sql):
    found = query(spark, sf001)
    assert not found.isEmpty()
    assert_same_rows(found, sql, sf001)


def test_only_the_years_files_are_read(spark, sf0001):
    out = _scratch()
    jobs.load_filing_tables(spark, sf0001, out)
    filings = spark.read.parquet(f"{sf0001}/filings.parquet")
    scan = lambda *a: jobs.clean_period(spark, f"{out}/balances", filings, *a)
    plan = scan(2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2020)]" in plan
    files = scan(2020).select(F.input_file_name()).distinct().collect()
    assert files and all("/year=2020/" in f[0] for f in files)
    years = [scan(y) for y in range(2016, 2024)]
    stored = spark.read.parquet(f"{out}/balances")
    assert sum(y.count() for y in years) == stored.count()
    states = [r[0] for r in filings.where("state is not null").select("state").distinct().collect()]
    known = scan(2020).join(filings.where("state is not null"), "filing_id", "left_semi").count()
    assert sum(scan(2020, s).count() for s in states) == known
    assert scan(1900).count() == 0 and scan(2020, "no such state").count() == 0


def test_labels_over_four_levels(spark):
    chart = [  # filing, code, parent, nature
        (1, "a", None, "01"), (1, "a.b", "a", "01"), (1, "a.b.c", "a.b", "01"), (1, "a.b.c.d", "a.b.c", "01"),
        (1, "a.b.c.e", "a.b.c", "01"), (1, "a.b.c.e", "a.b.c", "01"), (1, "a.b.f", "a.b", "04"), (1, "a.g", "a", None),
        (1, "lost", "missing", "02"), (1, "none", None, "04"), (1, None, "a", "01"),
        (1, "x", "y", "03"), (1, "y", "x", "03"), (1, "z", "x", "03"), (1, "self", "self", "03"), (2, "a", None, "02")]
    own = [(1, "a.b.c.d", "1.01"), (1, "a.b.c.e", "1.02"), (1, "a.b.f", "1.02"), (1, "z", "3.01"), (1, "self", "9"), (1, "a.g", None)]
    merged = merge_label_sources(spark.createDataFrame(chart, "filing_id long, code string, parent_code string, nature string"),
                                 spark.createDataFrame(own, "filing_id long, code string, class_code string"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in merged.collect()} == {
        (1, "a.b.c.d"): ("1.01", "own"), (1, "a.b.c.e"): ("1.02", "own"), (1, "a.b.f"): ("1.02", "own"),
        (1, "a.b.c"): ("1.01", "below"), (1, "a.b"): ("1.02", "below"), (1, "a"): ("1.02", "below"), (1, "a.g"): ("1.02", "above"),
        (1, "lost"): ("2", "nature"), (1, "none"): (None, None), (1, "x"): ("3.01", "below"), (1, "y"): ("3.01", "below"),
        (1, "z"): ("3.01", "own"), (1, "self"): ("9", "own"), (2, "a"): ("2", "nature")}


def test_sources_of_labels_are_reported(spark, sf0001):
    out = _scratch()
    merged = classification.merge_label_sources(spark, sf0001, out)
    assert dict(spark.read.parquet(f"{out}/sources").collect()) == dict(merged.groupBy("source").count().collect())


def test_unseen_values_share_a_number(spark):
    rows = spark.createDataFrame([("f", v) for v in "bbac"] + [("g", "z")], "feature string, value string")
    learnt = learn_value_map(rows)
    later = spark.createDataFrame([("f", "a"), ("f", "new"), ("f", "newer"), ("g", "b"), ("h", "b")], "feature string, value string")
    assert {(r.feature, r.value): r["index"] for r in number_values(later, learnt).collect()} == {
        ("f", "a"): 1, ("f", "new"): 3, ("f", "newer"): 3, ("g", "b"): 1, ("h", "b"): 0}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_brute_force(spark):
    rng = random.Random(8)
    names = {"a", "b", "ab", "x" * 60}
    for size in (4, 5, 9, 10, 15, 23, 31):
        word = "".join(rng.choice("abc ") for _ in range(size))
        for _ in range(25):
            other = list(word)
            for _ in range(rng.randrange(size // 4 + 2)):
                at = rng.randrange(len(other) + 1)
                other[at:at + rng.randrange(2)] = rng.choice(["", "a", "b"])
            names.add("".join(other) or "a")
    used = {n: rng.choice([1, 1, 2, 3, 8, 40, 900]) for n in names}
    expected = {}
    for n, k in used.items():
        near = [(-used[m], distance(n, m) / max(len(n), len(m)), m) for m in names if used[m] > k]
        near = [c for c in near if c[1] <= 0.2]
        if near:
            expected[n] = min(near)[2]
    found = similar_names(spark.createDataFrame(list(used.items()), "name string, filings long"))
    assert {r.name: r.similar_name for r in found.collect()} == expected
    assert similar_names(spark.createDataFrame([], "name string, filings long")).count() == 0
