"""Statement-line cascade steps against DuckDB SQL, and cascade laws."""

import tempfile

import pytest

from ledgerlens.operators import cascade
from ledgerlens.plans import jobs
from ledgerlens.plans import lines as li
from ledgerlens.plans.ledger import Ledger
from tests.conftest import assert_same_rows

CASES = [
    ("unify_statement_lines", li.unify_statement_lines, li.UNIFY_STATEMENT_LINES_SQL),
    ("cross_evidence_level1", li.cross_evidence_level1, li.CROSS_EVIDENCE_LEVEL1_SQL),
    ("match_exact_code", li.match_exact_code, li.MATCH_EXACT_CODE_SQL),
    ("match_code_prefix", li.match_code_prefix, li.MATCH_CODE_PREFIX_SQL),
    ("inherit_from_parent", li.inherit_from_parent, li.INHERIT_FROM_PARENT_SQL),
    ("keyword_priority_lines", li.keyword_priority_lines, li.KEYWORD_PRIORITY_LINES_SQL),
    ("reference_match_flags", li.reference_match_flags, li.REFERENCE_MATCH_FLAGS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert df.count() > 0
    assert_same_rows(df, sql, sf001)


def test_cascade_keeps_rows_and_labels_everything(spark, sf001):
    unified = li.unify_statement_lines(spark, sf001).count()
    c = li.classify_cascade(spark, sf001)
    rows = c.collect()
    assert len(rows) == unified
    methods = {r.method for r in rows}
    assert {"exact", "parent", "keyword", "fallback"} <= methods
    assert all(r.class_code is not None or r.method is None for r in rows)


def test_label_reference_chart_and_structural(spark, sf001):
    ref = li.label_reference_chart(spark, sf001).collect()
    assert all(r.class_code is not None for r in ref if r.code not in ("3", "3.01", "3.02", "3.01.01", "3.02.02"))
    st = li.structural_classification(spark, sf001)
    assert st.where("class_code is not null").count() > 0
    rep = li.structural_coverage_report(spark, sf001).collect()
    assert rep and all(0 <= r.level1_share <= 1 for r in rep)
    job = jobs.cascade_line_classification(spark, sf001, tempfile.mkdtemp(prefix="ledgerlens-test-"))
    assert job.count() == job.select("statement", "filing_id", "code").distinct().count()


def test_lines_that_share_a_code_stay_apart(spark, sf001):
    """Two different lines under one code, each with its own evidence."""
    led = Ledger.of(spark, sf001)
    schema = ("statement string, filing_id long, code string, parent_code string, name string, nature string, side string, "
              "depth int")
    rows = [("BS", 1, "X1", None, "caixa", "01", "A", 3), ("BS", 1, "X1", None, "fornecedores", "02", "P", 3)]
    found = cascade.classify_cascade(spark.createDataFrame(rows, schema), led.t.reference_chart, led.rules, led.tax).collect()
    assert sorted(r.group1 for r in found) == ["asset", "liability"]
