"""Label sources, resolution and quality reports against DuckDB SQL at sf0.01."""

import pytest

from ledgerlens.operators.classify import rule_account_classes
from ledgerlens.operators.taxonomy import TaxonomyIndex
from ledgerlens.plans import classification as cl
from ledgerlens.plans import preparation as pr
from tests.conftest import assert_same_rows

CASES = [
    ("normalize_descriptions", pr.normalize_descriptions, pr.NORMALIZE_DESCRIPTIONS_SQL),
    ("code_features", pr.code_features, pr.CODE_FEATURES_SQL),
    ("clean_accounts", pr.clean_accounts, pr.CLEAN_ACCOUNTS_SQL),
    ("duplicate_key_stats", pr.duplicate_key_stats, pr.DUPLICATE_KEY_STATS_SQL),
    ("closing_balances", pr.closing_balances, pr.CLOSING_BALANCES_SQL),
    ("signed_balances", pr.signed_balances, pr.SIGNED_BALANCES_SQL),
    ("complete_filings", pr.complete_filings, pr.COMPLETE_FILINGS_SQL),
    ("taxonomy_paths", pr.taxonomy_paths, pr.TAXONOMY_PATHS_SQL),
    ("chart_profile", pr.chart_profile, pr.CHART_PROFILE_SQL),
    ("monthly_components", pr.monthly_components, pr.MONTHLY_COMPONENTS_SQL),
    ("benchmark_ratios", pr.benchmark_ratios, pr.BENCHMARK_RATIOS_SQL),
    ("cross_statement_accounts", pr.cross_statement_accounts, pr.CROSS_STATEMENT_ACCOUNTS_SQL),
    ("check_rollups", pr.check_rollups, pr.CHECK_ROLLUPS_SQL),
    ("conforming_filings", pr.conforming_filings, pr.CONFORMING_FILINGS_SQL),
    ("rank_keyword_candidates", cl.rank_keyword_candidates, cl.RANK_KEYWORD_CANDIDATES_SQL),
    ("dictionary_classification", cl.dictionary_classification, cl.DICTIONARY_CLASSIFICATION_SQL),
    ("inherit_from_children", cl.inherit_from_children, cl.INHERIT_FROM_CHILDREN_SQL),
    ("resolve_best_label", cl.resolve_best_label, cl.RESOLVE_BEST_LABEL_SQL),
    ("finalize_labels", cl.finalize_labels, cl.FINALIZE_LABELS_SQL),
    ("check_nature", cl.check_nature, cl.CHECK_NATURE_SQL),
    ("classification_coverage", cl.classification_coverage, cl.CLASSIFICATION_COVERAGE_SQL),
    ("coverage_funnel", cl.coverage_funnel, cl.COVERAGE_FUNNEL_SQL),
    ("method_breakdown", cl.method_breakdown, cl.METHOD_BREAKDOWN_SQL),
    ("review_queue", cl.review_queue, cl.REVIEW_QUEUE_SQL),
    ("unclassified_patterns", cl.unclassified_patterns, cl.UNCLASSIFIED_PATTERNS_SQL),
    ("unlabelled_balances", cl.unlabelled_balances, cl.UNLABELLED_BALANCES_SQL),
    ("accuracy_by_level", cl.accuracy_by_level, cl.ACCURACY_BY_LEVEL_SQL),
    ("classification_metrics", cl.classification_metrics, cl.CLASSIFICATION_METRICS_SQL),
    ("per_class_metrics", cl.per_class_metrics, cl.PER_CLASS_METRICS_SQL),
    ("confusion_matrix", cl.confusion_matrix, cl.CONFUSION_MATRIX_SQL),
    ("top_confusions", cl.top_confusions, cl.TOP_CONFUSIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert_same_rows(df, sql, sf001)


MORE = [
    ("class_distribution", cl.class_distribution, cl.CLASS_DISTRIBUTION_SQL),
    ("filing_scorecard", cl.filing_scorecard, cl.FILING_SCORECARD_SQL),
    ("run_summary", cl.run_summary, cl.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", MORE, ids=[c[0] for c in MORE])
def test_reports_match_reference_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert df.count() > 0
    assert_same_rows(df, sql, sf001)


def test_rules_run_once_per_name(spark):
    """A filter on the class does not carry the keyword rules below the step that makes the names distinct."""
    taxonomy = spark.createDataFrame(
        [("1", "Assets", "BS", None, 1, ["assets"], 1), ("1.01", "Cash", "BS", "1", 2, ["cash"], 2)],
        "code string, name string, kind string, parent_code string, level int, keywords array<string>, position int")
    facts = spark.createDataFrame(
        [(1, "a", True, "Cash", "01"), (2, "a", True, "cash", "01"), (3, "a", True, None, None), (4, "a", True, "Cash", None)],
        "filing_id long, code string, has_leaf boolean, leaf_name string, leaf_nature string")
    found = rule_account_classes(facts, TaxonomyIndex(taxonomy))
    assert {r.filing_id: r.class_code for r in found.collect()} == {1: "1.01", 2: "1.01", 3: None, 4: None}
    plan = found.where("class_code is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" in plan
    below = plan[plan.rindex("Aggregate [norm_name"):].split("\n", 1)[1]
    assert "lambda" not in below
