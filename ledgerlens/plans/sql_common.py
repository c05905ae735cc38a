"""Shared DuckDB SQL fragments that state the core chain's results.

This SQL is written independently of the Spark plans and is used by the
test-suite to check them.  The fragments are common table expressions
over the raw tables (registered as views under their own names); each
query's SQL is the fragments it needs followed by one final SELECT.
"""

from __future__ import annotations


def norm(x: str) -> str:
    """SQL for the name normalisation rule applied to expression ``x``."""
    return (
        "nullif(nullif(trim(regexp_replace(translate(lower({x}), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'),"
        " '[^a-z0-9]+', ' ', 'g')), ''), 'null')"
    ).format(x=x)


def debit(amount: str, flag: str) -> str:
    return (
        f"CAST(CASE upper(trim({flag})) WHEN 'D' THEN {amount} WHEN 'C' THEN -{amount} ELSE 0 END AS DECIMAL(20,2))"
    )


CURRENT = """
cur AS (
  SELECT filing_id, company_id, period, CAST(period // 100 AS INTEGER) AS year, book_id, state, is_large,
         received_at, CAST(cnt - 1 AS INTEGER) AS replaced
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, period, book_id
                                     ORDER BY received_at DESC, filing_id DESC) AS rn,
               count(*) OVER (PARTITION BY company_id, period, book_id) AS cnt
        FROM filings) x
  WHERE rn = 1
)"""

ACC = """
acc AS (
  SELECT filing_id, code, bool_or(is_leaf) AS has_leaf, min(nature) AS nature,
         min(name) FILTER (WHERE is_leaf) AS leaf_name, min(nature) FILTER (WHERE is_leaf) AS leaf_nature,
         min(depth) AS depth
  FROM accounts WHERE code IS NOT NULL GROUP BY filing_id, code
)"""

YEB = """
bal AS (SELECT DISTINCT * FROM balances WHERE filing_id IN (SELECT filing_id FROM cur)),
lastp AS (SELECT filing_id, max(sub_period) AS sp FROM bal GROUP BY filing_id),
yeb AS (
  SELECT b.filing_id, c.company_id, CAST(c.period // 100 AS INTEGER) AS year, c.period, b.sub_period, b.code,
         a.nature, {debit} AS debit_amount,
         coalesce(upper(trim(b.closing_dc)) IN ('D', 'C'), false) AS flag_known
  FROM bal b
  JOIN lastp l ON b.filing_id = l.filing_id AND b.sub_period = l.sp
  JOIN acc a ON a.filing_id = b.filing_id AND a.code = b.code AND a.has_leaf
  JOIN cur c ON c.filing_id = b.filing_id
)""".format(debit=debit("b.closing", "b.closing_dc"))

TAX = """
tpath(code, cur, path) AS (
  SELECT code, parent_code, [code] FROM taxonomy
  UNION ALL
  SELECT r.code, t.parent_code, list_prepend(t.code, r.path)
  FROM tpath r JOIN taxonomy t ON t.code = r.cur
  WHERE NOT list_contains(r.path, t.code)
),
tp AS (SELECT code, arg_max(path, len(path)) AS path FROM tpath GROUP BY code),
tanc AS (
  SELECT tp.code,
         max(u.a) FILTER (WHERE t.level = 1) AS l1,
         max(u.a) FILTER (WHERE t.level = 2) AS l2,
         max(u.a) FILTER (WHERE t.level = 3) AS l3
  FROM tp, unnest(tp.path) AS u(a) JOIN taxonomy t ON t.code = u.a
  GROUP BY tp.code
),
tleaf AS (
  SELECT t.code, t.position, tp.path[1] AS root,
         list_filter(list_transform(t.keywords, lambda k: {nk}), lambda k: k IS NOT NULL) AS kw
  FROM taxonomy t JOIN tp ON tp.code = t.code
  WHERE t.code NOT IN (SELECT parent_code FROM taxonomy WHERE parent_code IS NOT NULL)
)""".format(nk=norm("k"))

RULES = """
leafacc AS (
  SELECT filing_id, code, {nn} AS norm_name, leaf_nature AS nature FROM acc WHERE has_leaf
),
hits AS (
  SELECT a.filing_id, a.code, l.code AS leaf, l.position,
         len(list_filter(l.kw, lambda k: contains(a.norm_name, k))) AS h
  FROM leafacc a JOIN tleaf l
    ON (a.nature = '01' AND l.root = '1') OR (a.nature = '02' AND l.root = '2')
    OR (a.nature = '03' AND l.root = '3') OR (a.nature = '04' AND l.root IN ('4', '5', '6'))
),
best AS (
  SELECT filing_id, code, leaf, h FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_id, code ORDER BY h DESC, position) AS rn
    FROM hits WHERE h > 0) x WHERE rn = 1
),
rac AS (
  SELECT a.filing_id, a.code, a.norm_name, a.nature,
         coalesce(b.leaf, CASE a.nature WHEN '01' THEN '1' WHEN '02' THEN '2' WHEN '03' THEN '3' END) AS class_code,
         CAST(coalesce(b.h, 0) AS INTEGER) AS hits,
         CASE WHEN b.leaf IS NOT NULL THEN 1.0
              WHEN a.nature IN ('01', '02', '03') THEN 0.5 END AS confidence
  FROM leafacc a LEFT JOIN best b ON a.filing_id = b.filing_id AND a.code = b.code
),
rules AS (
  SELECT r.filing_id, r.code, r.norm_name, r.nature, r.class_code, x.l1 AS level1, x.l2 AS level2, x.l3 AS level3,
         r.hits, CAST(r.confidence AS DOUBLE) AS confidence
  FROM rac r LEFT JOIN tanc x ON x.code = r.class_code
)""".format(nn=norm("leaf_name"))

CLASSIFIED = """
cb AS (
  SELECT y.filing_id, y.company_id, y.year, y.code, y.debit_amount, r.class_code, r.level1, r.level2, r.level3,
         r.confidence,
         CAST(CASE WHEN r.level1 IN ('1', '5', '6') THEN y.debit_amount
                   WHEN r.level1 IN ('2', '3', '4') THEN -y.debit_amount END AS DECIMAL(20,2)) AS natural_amount
  FROM yeb y LEFT JOIN rules r ON r.filing_id = y.filing_id AND r.code = y.code
)"""

BS = """
bsn AS (
  SELECT c.company_id, c.year, u.n AS node_code, t.level, CAST(sum(c.natural_amount) AS DECIMAL(38,2)) AS amount
  FROM cb c JOIN tp ON tp.code = c.class_code, unnest(tp.path) AS u(n)
  JOIN taxonomy t ON t.code = u.n
  WHERE c.level1 IN ('1', '2', '3') AND t.level BETWEEN 1 AND 3
  GROUP BY c.company_id, c.year, u.n, t.level
),
bsg AS (
  SELECT company_id, year,
         CAST(coalesce(sum(amount) FILTER (WHERE node_code = '1'), 0) AS DECIMAL(38,2)) AS assets,
         CAST(coalesce(sum(amount) FILTER (WHERE node_code = '2'), 0) AS DECIMAL(38,2)) AS liabilities,
         CAST(coalesce(sum(amount) FILTER (WHERE node_code = '3'), 0) AS DECIMAL(38,2)) AS equity
  FROM bsn GROUP BY company_id, year
),
bsheet AS (
  SELECT n.company_id, n.year, n.node_code, CAST(n.level AS INTEGER) AS level, n.amount, g.assets, g.liabilities,
         g.equity, CAST(g.liabilities + g.equity AS DECIMAL(38,2)) AS liabilities_equity,
         CAST(g.assets - g.liabilities - g.equity AS DECIMAL(38,2)) AS gap
  FROM bsn n JOIN bsg g USING (company_id, year)
)"""


def _node(name: str, code: str) -> str:
    return f"CAST(coalesce(max(amount) FILTER (WHERE node_code = '{code}'), 0) AS DECIMAL(38,2)) AS {name}"


WIDE = """
wide AS (
  SELECT company_id, year, {cols}, max(gap) AS gap
  FROM bsheet GROUP BY company_id, year
)""".format(
    cols=", ".join(
        _node(n, c)
        for n, c in [
            ("assets", "1"), ("current_assets", "1.01"), ("cash", "1.01.01"), ("receivables", "1.01.02"),
            ("inventory", "1.01.03"), ("non_current_assets", "1.02"), ("long_term_receivables", "1.02.01"),
            ("fixed_assets", "1.02.03"), ("liabilities", "2"), ("current_liabilities", "2.01"),
            ("non_current_liabilities", "2.02"), ("equity", "3"),
        ]
    )
)


def _d(node: str) -> str:
    return (
        f"CAST(coalesce(sum(debit_amount) FILTER (WHERE class_code = '{node}' OR starts_with(class_code, '{node}.')), 0)"
        " AS DECIMAL(38,2))"
    )


def _margin(x: str) -> str:
    return f"CASE WHEN net_revenue <> 0 THEN CAST({x} AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100.0 ELSE 0.0 END"


INCOME = """
isd AS (
  SELECT company_id, year, {d401} AS d401, {d402} AS d402, {d403} AS d403, {d5} AS d5, {d601} AS d601,
         {d60103} AS d60103, {d602} AS d602
  FROM cb WHERE level1 IN ('4', '5', '6') GROUP BY company_id, year
),
is1 AS (
  SELECT company_id, year, CAST(-d401 AS DECIMAL(38,2)) AS gross_revenue, d402 AS deductions,
         CAST(-d401 - d402 AS DECIMAL(38,2)) AS net_revenue, d5 AS cost,
         d601 AS operating_expenses, d60103 AS finance_cost, CAST(-d403 AS DECIMAL(38,2)) AS finance_income,
         d602 AS income_tax
  FROM isd
),
is2 AS (
  SELECT *, CAST(net_revenue - cost AS DECIMAL(38,2)) AS gross_profit,
         CAST(net_revenue - cost - operating_expenses AS DECIMAL(38,2)) AS operating_profit,
         CAST(net_revenue - cost - operating_expenses + finance_cost AS DECIMAL(38,2)) AS ebit,
         CAST(finance_income - finance_cost AS DECIMAL(38,2)) AS finance_result
  FROM is1
),
income AS (
  SELECT company_id, year, gross_revenue, deductions, net_revenue, cost, gross_profit, operating_expenses,
         operating_profit, finance_cost, ebit, finance_income, finance_result,
         CAST(ebit + finance_result AS DECIMAL(38,2)) AS pre_tax, income_tax,
         CAST(ebit + finance_result - income_tax AS DECIMAL(38,2)) AS net_income,
         {gm} AS gross_margin, {om} AS operating_margin,
         {nm} AS net_margin
  FROM is2
)""".format(
    d401=_d("4.01"), d402=_d("4.02"), d403=_d("4.03"), d5=_d("5"), d601=_d("6.01"), d60103=_d("6.01.03"),
    d602=_d("6.02"), gm=_margin("gross_profit"), om=_margin("operating_profit"),
    nm=_margin("ebit + finance_result - income_tax"),
)


def ratio(n: str, d: str) -> str:
    return f"(CASE WHEN CAST({d} AS DOUBLE) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END)"


EQUATION = """
eq AS (
  SELECT company_id, year, assets, liabilities, equity, gap,
         CASE WHEN assets <> 0 THEN CAST(abs(gap) AS DOUBLE) / CAST(abs(assets) AS DOUBLE) * 100.0 END AS gap_pct
  FROM wide
),
equation AS (
  SELECT *, coalesce(abs(gap) <= 0 OR (gap_pct IS NOT NULL AND gap_pct <= 1.0), false) AS valid FROM eq
)"""

RATIOS = """
bsr AS (
  SELECT company_id, year,
    {cur} AS "current", {quick} AS quick, {cash} AS cash_ratio, {gen} AS general, {debt} AS debt_ratio,
    {debt} * 100.0 AS debt_pct, {sts} AS short_term_share, {fte} AS fixed_to_equity, {ftl} AS fixed_to_long_funds,
    {dte} AS debt_to_equity, {es} AS equity_share,
    CAST(current_assets - current_liabilities AS DECIMAL(38,2)) AS working_capital,
    {wca} AS working_capital_to_assets, {solv} AS solvency
  FROM wide
)""".format(
    cur=ratio("current_assets", "current_liabilities"),
    quick=ratio("current_assets - inventory", "current_liabilities"),
    cash=ratio("cash", "current_liabilities"),
    gen=ratio("current_assets + non_current_assets", "current_liabilities + non_current_liabilities"),
    debt=ratio("liabilities", "assets"),
    sts=ratio("current_liabilities", "liabilities"),
    fte=ratio("non_current_assets", "equity"),
    ftl=ratio("non_current_assets", "equity + non_current_liabilities"),
    dte=ratio("liabilities", "equity"),
    es=ratio("equity", "liabilities + equity"),
    wca=ratio("current_assets - current_liabilities", "assets"),
    solv=ratio("assets", "liabilities"),
)


def _grade(score: str) -> str:
    return (
        f"CASE WHEN {score} IS NULL THEN NULL WHEN {score} >= 80 THEN 'excellent' WHEN {score} >= 60 THEN 'good' "
        f"WHEN {score} >= 40 THEN 'fair' WHEN {score} >= 20 THEN 'weak' ELSE 'critical' END"
    )


def _mean2(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL "
        f"ELSE (coalesce({a}, 0) + coalesce({b}, 0)) * 1.0 / ((CASE WHEN {a} IS NULL THEN 0 ELSE 1 END) + "
        f"(CASE WHEN {b} IS NULL THEN 0 ELSE 1 END)) END"
    )


HEALTH = """
hp AS (
  SELECT company_id, year,
    CAST(CASE WHEN "current" IS NULL THEN NULL WHEN "current" >= 1.5 THEN 100 WHEN "current" >= 1 THEN 70
         WHEN "current" >= 0.5 THEN 40 ELSE 0 END AS INTEGER) AS liquidity_points,
    CAST(CASE WHEN debt_ratio IS NULL THEN NULL WHEN debt_ratio <= 0.3 THEN 100 WHEN debt_ratio <= 0.5 THEN 70
         WHEN debt_ratio <= 0.7 THEN 40 ELSE 0 END AS INTEGER) AS debt_points
  FROM bsr
),
health AS (
  SELECT company_id, year, liquidity_points, debt_points, CAST({m} AS DOUBLE) AS health_score,
         {g} AS grade
  FROM hp
)""".format(m=_mean2("liquidity_points", "debt_points"), g=_grade(_mean2("liquidity_points", "debt_points")))

PROFIT = """
pj AS (
  SELECT coalesce(i.company_id, w.company_id) AS company_id, coalesce(i.year, w.year) AS year,
         coalesce(i.gross_margin, 0.0) AS gross_margin, coalesce(i.operating_margin, 0.0) AS operating_margin,
         coalesce(i.net_margin, 0.0) AS net_margin,
         coalesce(i.net_revenue, 0) AS rev, coalesce(i.net_income, 0) AS ni, coalesce(i.ebit, 0) AS ebit,
         coalesce(w.assets, 0) AS a, coalesce(w.equity, 0) AS e, coalesce(w.current_liabilities, 0) AS cl
  FROM income i FULL JOIN wide w ON i.company_id = w.company_id AND i.year = w.year
),
prof AS (
  SELECT company_id, year, gross_margin, operating_margin, net_margin, CAST(ebit AS DECIMAL(38,2)) AS ebitda,
         coalesce({ebm} * 100.0, 0.0) AS ebitda_margin,
         {roa} * 100.0 AS roa, {roe} * 100.0 AS roe, {roic} * 100.0 AS roic,
         {at} AS asset_turnover, {et} AS equity_turnover, {em} AS equity_multiplier,
         net_margin / 100.0 * {at} * {em} * 100.0 AS dupont_roe
  FROM pj
)""".format(
    ebm=ratio("ebit", "rev"), roa=ratio("ni", "a"), roe=ratio("ni", "e"), roic=ratio("ebit", "a - cl"),
    at=ratio("rev", "a"), et=ratio("rev", "e"), em=ratio("a", "e"),
)

PGRADE = """
pp AS (
  SELECT company_id, year,
    CAST(CASE WHEN roe IS NULL THEN NULL WHEN roe >= 20 THEN 100 WHEN roe >= 15 THEN 80 WHEN roe >= 10 THEN 60
         WHEN roe >= 5 THEN 40 WHEN roe >= 0 THEN 20 ELSE 0 END AS INTEGER) AS roe_points,
    CAST(CASE WHEN net_margin IS NULL THEN NULL WHEN net_margin >= 20 THEN 100 WHEN net_margin >= 10 THEN 70
         WHEN net_margin >= 5 THEN 50 WHEN net_margin >= 0 THEN 30 ELSE 0 END AS INTEGER) AS margin_points
  FROM prof
),
pgrade AS (
  SELECT company_id, year, roe_points, margin_points, CAST({m} AS DOUBLE) AS score, {g} AS grade FROM pp
)""".format(m=_mean2("roe_points", "margin_points"), g=_grade(_mean2("roe_points", "margin_points")))

PROFILE = """
profile AS (
  SELECT q.company_id, q.year, q.assets, q.liabilities, q.equity, q.gap, q.gap_pct, q.valid,
         i.net_revenue, i.net_income, r."current", r.quick, r.cash_ratio, r.general, r.debt_ratio,
         p.roa, p.roe, p.roic, p.net_margin, h.health_score, h.grade AS health_grade,
         g.score AS profitability_score, g.grade AS profitability_grade
  FROM equation q
  LEFT JOIN income i USING (company_id, year)
  LEFT JOIN bsr r USING (company_id, year)
  LEFT JOIN prof p USING (company_id, year)
  LEFT JOIN health h USING (company_id, year)
  LEFT JOIN pgrade g USING (company_id, year)
)"""


def with_ctes(*parts: str) -> str:
    """``WITH RECURSIVE`` clause joining the given CTE fragments."""
    return "WITH RECURSIVE " + ",".join(p.strip("\n") for p in parts) + "\n"


CORE = (CURRENT, ACC, YEB, TAX, RULES, CLASSIFIED)
STATEMENTS = CORE + (BS, WIDE, INCOME)
SCORES = STATEMENTS + (EQUATION, RATIOS, HEALTH, PROFIT, PGRADE, PROFILE)


DICTIONARY = """
dict AS (
  SELECT position, target_code,
         list_filter(list_transform(include, lambda w: {nw}), lambda w: w IS NOT NULL) AS inc,
         list_filter(list_transform(veto, lambda w: {nw}), lambda w: w IS NOT NULL) AS veto
  FROM dictionaries
),
opened AS (
  SELECT r.*, (r.class_code IS NULL OR r.class_code IN (SELECT code FROM taxonomy WHERE level = 1)) AS is_open
  FROM rules r
),
fired AS (
  SELECT filing_id, code, position, target_code FROM (
    SELECT o.filing_id, o.code, d.position, d.target_code,
           row_number() OVER (PARTITION BY o.filing_id, o.code ORDER BY d.position) AS rn
    FROM opened o JOIN dict d
      ON len(list_filter(d.inc, lambda w: contains(o.norm_name, w))) > 0
     AND len(list_filter(d.veto, lambda w: contains(o.norm_name, w))) = 0
    WHERE o.is_open) x WHERE rn = 1
),
dcls AS (
  SELECT o.filing_id, o.code,
         CASE WHEN f.position IS NOT NULL THEN f.target_code ELSE o.class_code END AS class_code,
         CASE WHEN f.position IS NOT NULL THEN 'dictionary' WHEN NOT o.is_open THEN 'rules'
              WHEN o.class_code IS NOT NULL THEN 'nature' END AS method,
         CAST(f.position AS INTEGER) AS rule_position,
         CASE WHEN f.position IS NOT NULL THEN CAST(0.75 AS DOUBLE) ELSE o.confidence END AS confidence
  FROM opened o LEFT JOIN fired f USING (filing_id, code)
)""".format(nw=norm("w"))

RESOLVED = """
cand AS (
  SELECT filing_id, code, label AS class_code, 'review' AS method, 1 AS rnk, CAST(1.0 AS DOUBLE) AS confidence, reviewed_at AS t
  FROM reviewed_labels
  UNION ALL
  SELECT filing_id, code, class_code, method,
         CASE method WHEN 'dictionary' THEN 2 WHEN 'rules' THEN 3 ELSE 4 END, confidence, NULL
  FROM dcls WHERE class_code IS NOT NULL
),
resolved AS (
  SELECT filing_id, code, class_code, method, CAST(confidence AS DOUBLE) AS confidence,
         CAST(candidates AS INTEGER) AS candidates FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_id, code
                                 ORDER BY rnk, confidence DESC NULLS LAST, t DESC NULLS LAST, class_code) AS rn,
           count(*) OVER (PARTITION BY filing_id, code) AS candidates
    FROM cand) x WHERE rn = 1
)"""

FINAL = """
final AS (
  SELECT r.filing_id, r.code, r.class_code AS final_class,
         CAST(CASE WHEN r.class_code IS NULL THEN 0 ELSE coalesce(t.level, 0) END AS INTEGER) AS depth_reached,
         r.confidence,
         CASE WHEN r.confidence IS NULL THEN 'none' WHEN r.confidence >= 0.95 THEN 'very_high'
              WHEN r.confidence >= 0.90 THEN 'high' WHEN r.confidence >= 0.80 THEN 'medium'
              WHEN r.confidence >= 0.70 THEN 'low' ELSE 'very_low' END AS band
  FROM resolved r LEFT JOIN taxonomy t ON t.code = r.class_code
)"""

ACCLAB = """
acclab AS (
  SELECT r.filing_id, r.code, r.nature, r.norm_name, coalesce(f.depth_reached, 0) AS depth_reached, f.confidence,
         f.band, f.final_class, CAST(fl.period // 100 AS INTEGER) AS year, fl.state
  FROM rules r LEFT JOIN final f USING (filing_id, code) LEFT JOIN filings fl USING (filing_id)
)"""

TRUTH = """
truth AS (
  SELECT filing_id, code, label FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_id, code ORDER BY reviewed_at DESC, label) AS rn
    FROM reviewed_labels) x WHERE rn = 1
),
pairs AS (
  SELECT t.filing_id, t.code, t.label AS truth, coalesce(d.class_code, 'none') AS prediction
  FROM truth t LEFT JOIN dcls d USING (filing_id, code)
)"""

LABELS = (ACC, TAX, RULES, DICTIONARY)


PANEL = """
reg AS (
  SELECT company_id, year, name, state, section, division, is_large FROM (
    SELECT *, CAST(period // 100 AS INTEGER) AS year,
           row_number() OVER (PARTITION BY company_id, period // 100 ORDER BY filing_id DESC) AS rn
    FROM companies) x WHERE rn = 1
),
rsk AS (
  SELECT company_id, year, score, evidence_count, risk_class FROM (
    SELECT *, CAST(period // 100 AS INTEGER) AS year,
           row_number() OVER (PARTITION BY company_id, period // 100 ORDER BY period DESC, score DESC) AS rn
    FROM risk_scores) x WHERE rn = 1
),
panel AS (
  SELECT p.company_id, p.year, g.name, g.state, g.section, g.division, g.is_large, p.assets, p.liabilities, p.equity,
         coalesce(p.net_revenue, 0) AS net_revenue, coalesce(p.net_income, 0) AS net_income,
         coalesce(p."current", 0.0) AS "current", coalesce(p.debt_ratio, 0.0) AS debt_ratio,
         coalesce(p.net_margin, 0.0) AS net_margin, coalesce(p.roa, 0.0) AS roa, coalesce(p.roe, 0.0) AS roe,
         coalesce(k.score, 0.0) AS score, coalesce(k.evidence_count, 0) AS evidence_count, k.risk_class
  FROM profile p LEFT JOIN reg g USING (company_id, year) LEFT JOIN rsk k USING (company_id, year)
  WHERE p.assets > 0
),
newest AS (SELECT max(year) AS y FROM panel)"""

AUDIT = SCORES + (PANEL,)
