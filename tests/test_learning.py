"""Training data, features, evaluation and model laws."""

import pytest
from ledgerlens.plans import learning as le
from ledgerlens.plans.ledger import Ledger
from tests.conftest import assert_same_rows

CASES = [
    ("training_candidates", le.training_candidates, le.TRAINING_CANDIDATES_SQL),
    ("account_features", le.account_features, le.ACCOUNT_FEATURES_SQL),
    ("class_weights", le.class_weights, le.CLASS_WEIGHTS_SQL),
    ("roc_auc", le.roc_auc, le.ROC_AUC_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001)


def test_stratified_sample_laws(spark, sf001):
    reviews = {(r.filing_id, r.code): r.label for r in Ledger.of(spark, sf001).reviews.collect()}
    for n in (1, 3):
        rows = le.stratified_sample(spark, sf001, n).collect()
        keys = [(r.filing_id, r.code) for r in rows]
        assert len(keys) == len(set(keys))
        per = {}
        for r in rows:
            assert reviews[(r.filing_id, r.code)] == r.label
            per[r.label] = per.get(r.label, 0) + 1
        sizes = {}
        for lab in reviews.values():
            sizes[lab] = sizes.get(lab, 0) + 1
        assert per == {k: min(n, v) for k, v in sizes.items()}
    again = le.stratified_sample(spark, sf001, 3).collect()
    assert sorted(again) == sorted(le.stratified_sample(spark, sf001, 3).collect())


@pytest.mark.parametrize("stratify", [False, True])
def test_split_laws(spark, sf001, stratify):
    rows = le.split_dataset(spark, sf001, stratify=stratify).collect()
    n = len(rows)
    assert len({(r.filing_id, r.code) for r in rows}) == n
    shares = {s: sum(r.split == s for r in rows) / n for s in ("train", "validation", "test")}
    for s, w in zip(("train", "validation", "test"), (0.70, 0.15, 0.15)):
        assert abs(shares[s] - w) <= 1.0 / n + 0.02 if not stratify else True
    if stratify:
        by = {}
        for r in rows:
            by.setdefault(r.label, []).append(r.split)
        for lab, splits in by.items():
            m = len(splits)
            if m >= 20:
                for s, w in zip(("train", "validation", "test"), (0.70, 0.15, 0.15)):
                    assert abs(splits.count(s) / m - w) <= 0.05
    again = le.split_dataset(spark, sf001, stratify=stratify).collect()
    assert sorted(again) == sorted(rows)


def test_training_rows_are_made_once(spark, sf0001):
    """Training rows are read from their own store, not from the balances, and hold the usual features."""
    rows = le._training_rows(Ledger.of(spark, sf0001), min_n=0)
    assert not rows.inputFiles()
    columns = ["filing_id", "code", "depth", "name_length", "nature", "abs_opening", "abs_closing", "keyword_hits"]
    made = rows.select(*columns)
    usual = le.account_features(spark, sf0001).join(rows.select(*le.KEY), le.KEY, "left_semi").select(*columns)
    assert made.count() == usual.count() > 0
    assert made.exceptAll(usual).isEmpty()


def test_text_classifier_laws(spark, sf001):
    out = le.fit_text_classifier(spark, sf001).collect()
    assert out
    for r in out:
        assert 0 < r.probability <= 1
    by_level = {}
    for r in out:
        by_level.setdefault(r.level, []).append(r)
    assert set(by_level) <= {1, 2, 3}


def test_account_classifier_and_scoring(spark, sf001):
    stats = le.train_account_classifier(spark, sf001).collect()
    assert {r.level for r in stats} == {1, 2, 3}
    test1 = [r for r in stats if r.level == 1 and r.split == "test"][0]
    assert test1.rows > 0
    scored = le.score_all_lines(spark, sf001)
    rows = scored.collect()
    feats = le.account_features(spark, sf001).count()
    assert len(rows) == feats
    led = Ledger.of(spark, sf001)
    leaves = {n.code for n in led.tax.leaves()}
    assert all(r.predicted in leaves for r in rows)
    assert all(0 < r.probability <= 1 for r in rows)
    again = {(r.filing_id, r.code): r.predicted for r in le.score_all_lines(spark, sf001).collect()}
    assert again == {(r.filing_id, r.code): r.predicted for r in rows}


def test_classify_chart_accounts_laws(spark, sf001):
    led = Ledger.of(spark, sf001)
    rules = {(r.filing_id, r.code): r for r in led.classes.collect()}
    out = le.classify_chart_accounts(spark, sf001).collect()
    assert len(out) == len(rules)
    for r in out:
        rule = rules[(r.filing_id, r.code)]
        if r.method == "rules":
            assert r.class_code == rule.class_code
        if r.method == "model":
            assert 0.7 <= r.confidence <= 1
            assert led.tax.nodes[r.class_code].is_leaf


def test_select_model_and_importance(spark, sf001):
    res = le.select_account_model(spark, sf001).collect()
    assert sum(r.chosen for r in res) == 1
    for r in res:
        assert r.val_accuracy is None or 0 <= r.val_accuracy <= 1
    imp = le.feature_importance(spark, sf001).collect()
    assert imp
    assert abs(imp[-1].cumulative - 1.0) < 1e-6 or abs(sum(r.importance for r in imp) - 1) < 1e-6


@pytest.mark.parametrize("fn", [le.fit_risk_forest, le.fit_risk_boosting])
def test_risk_models(spark, sf001, fn):
    rows = fn(spark, sf001).collect()
    assert rows
    assert all(0 <= r.probability <= 1 for r in rows)
