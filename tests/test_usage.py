"""Standard-chart usage reports against DuckDB SQL at sf0.01."""

import pytest

from ledgerlens.plans import usage as us
from tests.conftest import assert_same_rows

CASES = [
    ("account_usage", us.account_usage, us.ACCOUNT_USAGE_SQL),
    ("account_usage_rollup", us.account_usage_rollup, us.ACCOUNT_USAGE_ROLLUP_SQL),
    ("account_variability", us.account_variability, us.ACCOUNT_VARIABILITY_SQL),
    ("universal_accounts", us.universal_accounts, us.UNIVERSAL_ACCOUNTS_SQL),
    ("search_accounts", us.search_accounts, us.SEARCH_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert df.count() > 0
    assert_same_rows(df, sql, sf001)
