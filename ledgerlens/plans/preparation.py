"""Preparation reports over a folder of filing tables: descriptions, code
shapes, cleaning, repeats, closing and signed balances, complete filings,
taxonomy paths, chart profile, table profile and monthly components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, debit_signed
from ledgerlens.functions.distinct import distinct_rows
from ledgerlens.functions.joins import maybe_broadcast
from ledgerlens.functions.text import is_under
from ledgerlens.operators import prepare, ratios, similar_names, validate
from ledgerlens.operators.taxonomy import taxonomy_paths as _taxonomy_paths
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources import profile as profiling
from ledgerlens.sources.tables import FILING_TABLES, load_tables


def normalize_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Normalised name and first word for every chart row."""
    return prepare.normalize_descriptions(load_tables(spark, path).accounts)


NORMALIZE_DESCRIPTIONS_SQL = f"""
SELECT filing_id, code, name, n AS norm_name, CASE WHEN n IS NULL THEN NULL ELSE split_part(n, ' ', 1) END AS first_word
FROM (SELECT *, {S.norm('name')} AS n FROM accounts) x
"""


def code_features(spark: SparkSession, path: str) -> DataFrame:
    """Shape features of every account code."""
    return prepare.code_features(load_tables(spark, path).accounts)


CODE_FEATURES_SQL = """
SELECT filing_id, code, substr(code, 1, 1) AS first_char, substr(code, 1, 2) AS prefix2,
       CAST(length(code) AS INTEGER) AS code_length,
       CAST(length(code) - length(replace(code, '.', '')) AS INTEGER) AS dot_count,
       CAST(length(code) - length(regexp_replace(code, '[0-9]', '', 'g')) AS INTEGER) AS digit_count,
       regexp_matches(code, '[A-Za-z]') AS has_letter,
       CASE WHEN regexp_full_match(code, '[0-9]+(\\.[0-9]+){2,}') THEN 'dotted'
            WHEN starts_with(code, 'BP') THEN 'bp' WHEN starts_with(code, 'DRE') THEN 'dre'
            WHEN regexp_full_match(code, '[0-9]+') THEN 'digits' ELSE 'other' END AS shape
FROM (SELECT DISTINCT filing_id, code FROM accounts WHERE code IS NOT NULL) x
"""


def clean_accounts(spark: SparkSession, path: str, min_code_len: int = 3) -> DataFrame:
    """Distinct chart rows with usable codes and names."""
    kept, _ = prepare.clean_accounts(load_tables(spark, path).accounts, min_code_len)
    return kept


CLEAN_ACCOUNTS_SQL = """
SELECT DISTINCT * FROM accounts
WHERE NOT (code IS NULL OR trim(code) = '' OR upper(trim(code)) = 'NULL' OR length(trim(code)) < 3)
  AND NOT (name IS NULL OR trim(name) = '' OR upper(trim(name)) = 'NULL')
"""


def clean_accounts_dropped(spark: SparkSession, path: str, min_code_len: int = 3) -> DataFrame:
    """Side output of clean_accounts: dropped rows with their reason."""
    _, dropped = prepare.clean_accounts(load_tables(spark, path).accounts, min_code_len)
    return dropped


DUPLICATE_KEYS = {
    "accounts": ["filing_id", "code"],
    "balances": ["filing_id", "sub_period", "code"],
    "bs_lines": ["filing_id", "code"],
    "is_lines": ["filing_id", "code"],
    "companies": ["filing_id"],
    "risk_scores": ["company_id", "period"],
}


def duplicate_key_stats(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct natural keys and repeats per raw table."""
    t = load_tables(spark, path)
    return prepare.duplicate_key_stats({n: (t.get(n), k) for n, k in DUPLICATE_KEYS.items()})


def _dup_sql(name: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {name}) x) AS distinct_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) y) AS distinct_rows"""


DUPLICATE_KEY_STATS_SQL = "WITH s AS (" + " UNION ALL ".join(_dup_sql(n, k) for n, k in DUPLICATE_KEYS.items()) + """)
SELECT table_name, rows, distinct_keys, rows - distinct_keys AS surplus_rows,
       CASE WHEN rows > 0 THEN (rows - distinct_keys) * 1.0 / rows ELSE 0.0 END AS surplus_share,
       rows - distinct_rows AS identical_repeats
FROM s
"""


def closing_balances(spark: SparkSession, path: str) -> DataFrame:
    """All balance rows of each filing's last sub-period."""
    led = Ledger.of(spark, path)
    return prepare.closing_balances(led.t.balances, led.filing_rows)


CLOSING_BALANCES_SQL = """
SELECT b.* FROM balances b
JOIN (SELECT filing_id, max(sub_period) AS sp FROM balances GROUP BY filing_id) l
  ON b.filing_id = l.filing_id AND b.sub_period = l.sp
"""


def signed_balances(spark: SparkSession, path: str) -> DataFrame:
    """Debit-positive opening and closing with a movement check."""
    return prepare.signed_balances(load_tables(spark, path).balances)


SIGNED_BALANCES_SQL = f"""
SELECT filing_id, sub_period, code, o AS opening_signed, c AS closing_signed, m AS movement,
       NOT k AS unknown_flag, CASE WHEN k THEN o + m = c END AS consistent
FROM (SELECT *, {S.debit('opening', 'opening_dc')} AS o, {S.debit('closing', 'closing_dc')} AS c,
             CAST(debits - credits AS DECIMAL(21,2)) AS m,
             coalesce(upper(trim(opening_dc)) IN ('D', 'C') AND upper(trim(closing_dc)) IN ('D', 'C'), false) AS k
      FROM (SELECT DISTINCT * FROM balances) d) x
"""


def complete_filings(spark: SparkSession, path: str) -> DataFrame:
    """Filings that reported both a balance sheet and an income statement."""
    t = load_tables(spark, path)
    bs = t.bs_lines.groupBy("filing_id").agg(F.count(F.lit(1)).alias("bs_line_count"))
    is_ = t.is_lines.groupBy("filing_id").agg(F.count(F.lit(1)).alias("is_line_count"))
    return (
        t.filings.select("filing_id", "company_id", "period")
        .join(bs, "filing_id")
        .join(is_, "filing_id")
    )


COMPLETE_FILINGS_SQL = """
SELECT f.filing_id, f.company_id, f.period, b.n AS bs_line_count, i.n AS is_line_count
FROM filings f
JOIN (SELECT filing_id, count(*) AS n FROM bs_lines GROUP BY 1) b USING (filing_id)
JOIN (SELECT filing_id, count(*) AS n FROM is_lines GROUP BY 1) i USING (filing_id)
"""


def taxonomy_paths(spark: SparkSession, path: str) -> DataFrame:
    """Root-to-node path, level and statement of every taxonomy node."""
    return _taxonomy_paths(load_tables(spark, path).taxonomy)


TAXONOMY_PATHS_SQL = """
WITH RECURSIVE tpath(code, cur, path, names) AS (
  SELECT code, parent_code, [code], [name] FROM taxonomy
  UNION ALL
  SELECT r.code, t.parent_code, list_prepend(t.code, r.path), list_prepend(t.name, r.names)
  FROM tpath r JOIN taxonomy t ON t.code = r.cur WHERE NOT list_contains(r.path, t.code)
),
tp AS (SELECT code, arg_max(path, len(path)) AS path, arg_max(names, len(path)) AS names FROM tpath GROUP BY code)
SELECT t.code, t.level, CAST(len(tp.path) AS INTEGER) AS depth,
       CASE WHEN tp.path[1] IN ('1', '2', '3') THEN 'BS' WHEN tp.path[1] IN ('4', '5', '6') THEN 'IS' END AS statement,
       t.code NOT IN (SELECT parent_code FROM taxonomy WHERE parent_code IS NOT NULL) AS is_leaf,
       tp.path AS path_codes, tp.names AS path_names
FROM taxonomy t JOIN tp USING (code)
"""


def chart_profile(spark: SparkSession, path: str) -> DataFrame:
    """Accounts and filings by nature, by depth, and by first code character and nature."""
    d = distinct_rows(load_tables(spark, path).accounts).withColumn("first_char", F.substring("code", 1, 1))
    g = d.groupingSets(
        [["nature"], ["depth"], ["first_char", "nature"]], "nature", "depth", "first_char"
    ).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_leaf")).alias("leaf_accounts"),
        F.count_distinct("filing_id").alias("filings"),
        F.grouping_id().alias("gid"),
    )
    label = (
        F.when(F.col("gid") == 3, "nature").when(F.col("gid") == 5, "depth").otherwise("first_char_nature")
    )
    # Each grouping partitions all rows, so its group sizes sum to the row total.
    share = F.col("accounts") / F.sum("accounts").over(Window.partitionBy("gid"))
    return g.select(
        label.alias("grouping"), "nature", "depth", "first_char", "accounts", "leaf_accounts", "filings",
        share.alias("share"),
    )


CHART_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM accounts), n AS (SELECT count(*) AS n FROM d)
SELECT 'nature' AS grouping, nature, CAST(NULL AS INTEGER) AS depth, CAST(NULL AS VARCHAR) AS first_char,
       count(*) AS accounts, count(*) FILTER (WHERE is_leaf) AS leaf_accounts, count(DISTINCT filing_id) AS filings,
       count(*) * 1.0 / (SELECT n FROM n) AS share
FROM d GROUP BY nature
UNION ALL
SELECT 'depth', NULL, depth, NULL, count(*), count(*) FILTER (WHERE is_leaf), count(DISTINCT filing_id),
       count(*) * 1.0 / (SELECT n FROM n) FROM d GROUP BY depth
UNION ALL
SELECT 'first_char_nature', nature, NULL, substr(code, 1, 1), count(*), count(*) FILTER (WHERE is_leaf),
       count(DISTINCT filing_id), count(*) * 1.0 / (SELECT n FROM n) FROM d GROUP BY substr(code, 1, 1), nature
"""


def profile_tables(spark: SparkSession, path: str, tables: tuple[str, ...] = FILING_TABLES) -> DataFrame:
    """Schema and size profile of every named table, present or not."""
    return profiling.profile_tables(spark, path, tables)[0]


def monthly_components(spark: SparkSession, path: str) -> DataFrame:
    """Twelve reference-coded balance components per filing and sub-period."""
    led = Ledger.of(spark, path)
    return monthly_components_of(led)


# Components read from the filer's reference codes: name, reference prefix, credit-positive.
MONTHLY_COMPONENTS = [
    ("current_assets", "1.01", False),
    ("inventory", "1.01.03", False),
    ("long_term_receivables", "1.02.01", False),
    ("fixed_assets", "1.02.03", False),
    ("non_current_assets", "1.02", False),
    ("current_liabilities", "2.01", True),
    ("non_current_liabilities", "2.02", True),
    ("equity", "2.03", True),
    ("revenue", "3.01.01", True),
    ("cost", "3.01.02", False),
    ("expenses", "3.02.01", False),
    ("finance", "3.02.02", True),
]


def monthly_components_of(led: Ledger) -> DataFrame:
    t = led.t
    cur = maybe_broadcast(led.current.select("filing_id"), led.filing_rows, 16)
    b = (
        t.balances.where(F.col("reference_code").isNotNull())
        .join(cur, "filing_id", "left_semi")
        .dropDuplicates()
        .withColumn("amt", debit_signed("closing", "closing_dc"))
    )
    aggs = []
    for name, prefix, credit in MONTHLY_COMPONENTS:
        s = F.coalesce(F.sum(F.when(is_under("reference_code", prefix), F.col("amt"))), F.lit(0))
        aggs.append((-s if credit else s).cast(TOTAL).alias(name))
    g = b.groupBy("filing_id", "sub_period").agg(
        F.max("period_end").alias("period_end"), F.max("company_id").alias("company_id"), *aggs
    )
    sector = _filing_sector(t.companies)
    g = g.join(maybe_broadcast(sector, led.filing_rows, 48), "filing_id", "left")
    return g.select(
        "filing_id", "sub_period", "period_end", "company_id", "section", "division",
        *[n for n, _, _ in MONTHLY_COMPONENTS],
    )


def _filing_sector(companies: DataFrame) -> DataFrame:
    """Section and division per filing: the smallest (section, division), nulls last."""
    k = F.struct(
        F.col("section").isNull().alias("sn"), F.col("section").alias("s"),
        F.col("division").isNull().alias("dn"), F.col("division").alias("d"),
    )
    return companies.groupBy("filing_id").agg(F.min(k).alias("k")).select(
        "filing_id", F.col("k.s").alias("section"), F.col("k.d").alias("division")
    )


def _monthly_sql() -> str:
    parts = []
    for name, prefix, credit in MONTHLY_COMPONENTS:
        s = f"coalesce(sum(amt) FILTER (WHERE reference_code = '{prefix}' OR starts_with(reference_code, '{prefix}.')), 0)"
        parts.append(f"CAST({'-' if credit else ''}{s} AS DECIMAL(38,2)) AS {name}")
    return (
        S.with_ctes(S.CURRENT)
        + f""", b AS (SELECT *, {S.debit('closing', 'closing_dc')} AS amt
              FROM (SELECT DISTINCT * FROM balances WHERE reference_code IS NOT NULL
                    AND filing_id IN (SELECT filing_id FROM cur)) d),
g AS (SELECT filing_id, sub_period, max(period_end) AS period_end, max(company_id) AS company_id, {", ".join(parts)}
      FROM b GROUP BY filing_id, sub_period),
sec AS (SELECT filing_id, section, division FROM (
          SELECT *, row_number() OVER (PARTITION BY filing_id ORDER BY section ASC NULLS LAST,
                                       division ASC NULLS LAST) AS rn FROM companies) x WHERE rn = 1)
SELECT g.filing_id, g.sub_period, g.period_end, g.company_id, s.section, s.division,
       {", ".join(n for n, _, _ in MONTHLY_COMPONENTS)}
FROM g LEFT JOIN sec s USING (filing_id)
"""
    )


MONTHLY_COMPONENTS_SQL = _monthly_sql()


def benchmark_ratios(spark: SparkSession, path: str) -> DataFrame:
    """Ten benchmark ratios per filing and month from the reference-coded components."""
    return ratios.benchmark_ratios(monthly_components_of(Ledger.of(spark, path)))


def _benchmark_sql() -> str:
    r = S.ratio
    inner = MONTHLY_COMPONENTS_SQL
    return f"""
WITH m AS ({inner}),
x AS (SELECT *, current_liabilities + non_current_liabilities AS L, current_assets + non_current_assets AS A,
             revenue - cost - expenses + finance AS ni FROM m)
SELECT filing_id, sub_period, company_id, section, division,
       {r('current_assets', 'current_liabilities')} AS "current",
       {r('current_assets + long_term_receivables', 'L')} AS general,
       {r('L', 'A')} AS debt, {r('equity', 'L')} AS equity_to_debt, {r('revenue', 'A')} AS asset_turnover,
       {r('ni', 'revenue')} AS net_margin, {r('ni', 'A')} AS roa, {r('ni', 'equity')} AS roe,
       {r('fixed_assets', 'equity')} AS fixed_to_equity,
       {r('fixed_assets', 'equity + non_current_liabilities')} AS fixed_to_long_funds
FROM x
"""


BENCHMARK_RATIOS_SQL = _benchmark_sql()


def cross_statement_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Codes a company uses in both its balance sheet and its income statement."""
    led = Ledger.of(spark, path)
    return validate.cross_statement_accounts(led.t.bs_lines, led.t.is_lines, led.t.filings, led.filing_rows)


CROSS_STATEMENT_ACCOUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT *, 'BS' AS statement FROM bs_lines UNION ALL SELECT DISTINCT *, 'IS' FROM is_lines),
j AS (SELECT f.company_id, l.* FROM l JOIN filings f USING (filing_id) WHERE l.code IS NOT NULL)
SELECT company_id, code, list_sort(list(DISTINCT statement)) AS statements, count(DISTINCT filing_id) AS filings,
       CAST(sum({S.debit('closing', 'closing_dc')}) AS DECIMAL(38,2)) AS total
FROM j GROUP BY company_id, code HAVING count(DISTINCT statement) = 2
"""


def check_rollups(spark: SparkSession, path: str) -> DataFrame:
    """Each filed total line against the sum of its direct children."""
    t = load_tables(spark, path)
    return validate.check_rollups(t.bs_lines, t.is_lines)


CHECK_ROLLUPS_SQL = f"""
WITH l AS (SELECT *, {S.debit('closing', 'closing_dc')} AS v FROM (
             SELECT DISTINCT *, 'BS' AS statement FROM bs_lines UNION ALL SELECT DISTINCT *, 'IS' FROM is_lines) u),
p AS (SELECT statement, filing_id, code, CAST(sum(v) AS DECIMAL(38,2)) AS value FROM l WHERE code IS NOT NULL
      GROUP BY ALL),
k AS (SELECT statement, filing_id, parent_code AS code, CAST(count(*) AS INTEGER) AS children,
             CAST(sum(v) AS DECIMAL(38,2)) AS children_sum FROM l WHERE parent_code IS NOT NULL GROUP BY ALL)
SELECT statement, filing_id, code, value, children, children_sum,
       CAST(value - children_sum AS DECIMAL(38,2)) AS gap, value - children_sum = 0 AS ok
FROM p JOIN k USING (statement, filing_id, code)
"""


def conforming_filings(spark: SparkSession, path: str, min_share: float = 0.3, k: int = 1000) -> DataFrame:
    """Filings whose balance sheet codes most often match the standard chart."""
    t = load_tables(spark, path)
    return validate.conforming_filings(t.bs_lines, t.reference_chart, min_share, k)


CONFORMING_FILINGS_SQL = """
WITH c AS (SELECT DISTINCT filing_id, code FROM bs_lines WHERE code IS NOT NULL),
g AS (SELECT filing_id, count(*) AS codes,
             count(*) FILTER (WHERE code IN (SELECT code FROM reference_chart WHERE statement = 'BS')) AS matched
      FROM c GROUP BY filing_id),
s AS (SELECT *, matched * 1.0 / codes AS share FROM g WHERE matched * 1.0 / codes >= 0.3)
SELECT CAST(row_number() OVER (ORDER BY share DESC, codes DESC, filing_id) AS INTEGER) AS rank, filing_id, codes,
       matched, share
FROM s ORDER BY share DESC, codes DESC, filing_id LIMIT 1000
"""


def drop_immaterial(spark: SparkSession, path: str, eps: float = 0.01) -> DataFrame:
    """Balance rows that hold at least one material amount."""
    return prepare.drop_immaterial(load_tables(spark, path).balances, eps)


DROP_IMMATERIAL_SQL = """
SELECT DISTINCT * FROM balances WHERE abs(opening) > 0.01 OR abs(debits) > 0.01 OR abs(credits) > 0.01 OR abs(closing) > 0.01
"""


def similar_account_names(spark: SparkSession, path: str, percent: int = 80) -> DataFrame:
    """The more widely used name that each account name is probably a spelling variant of."""
    leaves = prepare.normalize_descriptions(load_tables(spark, path).accounts.where("is_leaf"))
    names = leaves.where("norm_name is not null").groupBy(F.col("norm_name").alias("name")).agg(
        F.count_distinct("filing_id").alias("filings"))
    return similar_names.similar_names(names, percent).withColumnRenamed("name", "norm_name")


SIMILAR_ACCOUNT_NAMES_SQL = f"""
WITH names AS (SELECT n, count(DISTINCT filing_id) AS filings FROM (SELECT filing_id, {S.norm('name')} AS n FROM accounts WHERE is_leaf) x
               WHERE n IS NOT NULL GROUP BY n),
pairs AS (SELECT a.n AS norm_name, a.filings, b.n AS similar_name, b.filings AS similar_filings,
                 CAST(levenshtein(a.n, b.n) AS INTEGER) AS distance, greatest(length(a.n), length(b.n)) AS longer
          FROM names a JOIN names b ON b.filings > a.filings)
SELECT norm_name, filings, similar_name, similar_filings, distance, 1 - distance / longer AS similarity
FROM pairs WHERE distance * 5 <= longer
QUALIFY row_number() OVER (PARTITION BY norm_name ORDER BY similar_filings DESC, distance / longer, similar_name) = 1
"""
