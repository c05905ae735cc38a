"""Peer grading reports: sector-by-size deciles, seven-step grades, the hybrid
score and critical list; and the filing-level chain of labelled totals,
eligibility, coarse ratios and size-band decile grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import peers, ratios, validate
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger

CY = ["company_id", "year"]
PEER_GROUP = ["year", "section", "band"]
COARSE_METRICS = ["debt", "margin", "roa", "roe"]


def company_sector(companies: DataFrame) -> DataFrame:
    """Smallest non-null section per company-year of the registry."""
    return companies.groupBy("company_id", F.expr("period div 100").cast("int").alias("year")).agg(
        F.min("section").alias("section")
    )


def peer_values(led: Ledger) -> DataFrame:
    """(company_id, year, section, band, metric, value) for the five graded ratios."""
    r = led.bs_ratios.select(*CY, "current", "general", "debt_ratio")
    p = led.profitability.select(*CY, "roa", "roe")
    bands = ratios.size_bands(led.wide).select(*CY, "band")
    base = r.join(p, CY, "left").join(bands, CY).join(company_sector(led.t.companies), CY, "left")
    return peers.long_metrics(base, [*CY, "section", "band"], list(peers.PEER_METRICS))


def peer_deciles(spark: SparkSession, path: str, min_n: int = 1) -> DataFrame:
    """Exact deciles, count, mean and deviation of each ratio per (year, section, size band)."""
    led = Ledger.of(spark, path)
    return peers.exact_deciles(peer_values(led), [*PEER_GROUP, "metric"], min_n).select(
        *PEER_GROUP, "metric", "n", "mean", "sd", "deciles"
    )


_PEER_BASE = S.with_ctes(*S.STATEMENTS, S.RATIOS, S.PROFIT) + """
, sec AS (SELECT company_id, CAST(period // 100 AS INTEGER) AS year, min(section) AS section FROM companies GROUP BY ALL),
base AS (
  SELECT r.company_id, r.year, s.section,
         CASE WHEN w.assets <= 1000000 THEN 'small' WHEN w.assets <= 10000000 THEN 'medium' ELSE 'large' END AS band,
         r."current", r.general, r.debt_ratio, p.roa, p.roe
  FROM bsr r JOIN wide w USING (company_id, year) LEFT JOIN prof p USING (company_id, year)
  LEFT JOIN sec s USING (company_id, year)
),
vals AS (
  SELECT company_id, year, section, band, metric, value FROM (
    SELECT company_id, year, section, band, 'current' AS metric, "current" AS value FROM base
    UNION ALL SELECT company_id, year, section, band, 'general', general FROM base
    UNION ALL SELECT company_id, year, section, band, 'debt_ratio', debt_ratio FROM base
    UNION ALL SELECT company_id, year, section, band, 'roa', roa FROM base
    UNION ALL SELECT company_id, year, section, band, 'roe', roe FROM base) u
  WHERE value IS NOT NULL
),
rk AS (SELECT *, row_number() OVER (PARTITION BY year, section, band, metric ORDER BY value) AS rn,
              count(*) OVER (PARTITION BY year, section, band, metric) AS n FROM vals),
dec AS (
  SELECT year, section, band, metric, max(n) AS n, list(value ORDER BY k) AS deciles
  FROM rk, (SELECT unnest(range(1, 10)) AS k) ks
  WHERE rn = (k * n + 9) // 10
  GROUP BY year, section, band, metric
),
pd AS (
  SELECT d.year, d.section, d.band, d.metric, d.n, s.mean, s.sd, d.deciles
  FROM dec d JOIN (SELECT year, section, band, metric, avg(value) AS mean, stddev_samp(value) AS sd FROM vals
                   GROUP BY ALL) s
    ON d.year = s.year AND d.section IS NOT DISTINCT FROM s.section AND d.band = s.band AND d.metric = s.metric
)"""

PEER_DECILES_SQL = _PEER_BASE + "\nSELECT * FROM pd"


def peer_deciles_approx(spark: SparkSession, path: str, min_n: int = 1, accuracy: int = 10000) -> DataFrame:
    """Peer deciles from mergeable quantile sketches, within n / accuracy ranks of exact."""
    led = Ledger.of(spark, path)
    return peers.approx_deciles(peer_values(led), [*PEER_GROUP, "metric"], min_n, accuracy).select(
        *PEER_GROUP, "metric", "n", "mean", "sd", "deciles"
    )


def _threshold_grades(led: Ledger) -> DataFrame:
    vals = peer_values(led)
    dec = peers.exact_deciles(vals, [*PEER_GROUP, "metric"])
    return peers.grade_by_thresholds(vals, dec, CY, PEER_GROUP)


def grade_by_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Seven-step grade of each company-year ratio against its peer deciles."""
    return _threshold_grades(Ledger.of(spark, path).stored())


_GRADES = _PEER_BASE + """
, graded AS (
  SELECT v.company_id, v.year, v.metric, v.value,
         CAST(CASE WHEN p.deciles IS NULL THEN NULL
              WHEN v.metric = 'debt_ratio' THEN
                CASE WHEN v.value <= p.deciles[1] THEN 1 WHEN v.value <= p.deciles[2] THEN 2
                     WHEN v.value <= p.deciles[4] THEN 3 WHEN v.value <= p.deciles[5] THEN 4
                     WHEN v.value <= p.deciles[7] THEN 5 WHEN v.value <= p.deciles[9] THEN 6 ELSE 7 END
              ELSE
                CASE WHEN v.value >= p.deciles[9] THEN 1 WHEN v.value >= p.deciles[8] THEN 2
                     WHEN v.value >= p.deciles[6] THEN 3 WHEN v.value >= p.deciles[5] THEN 4
                     WHEN v.value >= p.deciles[3] THEN 5 WHEN v.value >= p.deciles[1] THEN 6 ELSE 7 END
              END AS INTEGER) AS grade
  FROM vals v LEFT JOIN pd p
    ON v.year = p.year AND v.section IS NOT DISTINCT FROM p.section AND v.band = p.band AND v.metric = p.metric
)"""

GRADE_BY_THRESHOLDS_SQL = _GRADES + "\nSELECT * FROM graded"


def _hybrid(led: Ledger) -> DataFrame:
    return peers.hybrid_score(led.wide, _threshold_grades(led), led.kanitz("published"), led.class_sums)


def hybrid_score(spark: SparkSession, path: str) -> DataFrame:
    """Composite score from peer grades, Kanitz score and classification confidence."""
    return _hybrid(Ledger.of(spark, path).stored())


_KANITZ = """
, kz AS (
  SELECT w.company_id, w.year, f.factor,
         CASE WHEN f.factor IS NULL THEN NULL WHEN f.factor > 0 THEN 'solvent' WHEN f.factor > -3 THEN 'grey'
              ELSE 'insolvent' END AS zone,
         CASE WHEN f.factor IS NULL THEN NULL
              ELSE least(greatest(CASE WHEN f.factor >= 0 THEN 50 + 10 * f.factor
                                       WHEN f.factor >= -3 THEN 50 + 8.33 * f.factor
                                       ELSE 25 + 8.33 * (f.factor + 3) END, 0.0), 100.0) END AS kscore
  FROM wide w JOIN bsr r USING (company_id, year) LEFT JOIN prof p USING (company_id, year)
  CROSS JOIN LATERAL (SELECT 0.05 * (p.roe / 100.0)
      + 1.65 * """ + S.ratio("w.current_assets + w.long_term_receivables",
                              "w.current_liabilities + w.non_current_liabilities") + """
      + 3.55 * r.quick - 1.06 * r."current" - 0.33 * r.debt_to_equity AS factor) f
),
gm AS (SELECT company_id, year,
              sum(CASE grade WHEN 1 THEN 100 WHEN 2 THEN 85 WHEN 3 THEN 70 WHEN 4 THEN 55 WHEN 5 THEN 40
                             WHEN 6 THEN 25 WHEN 7 THEN 10 ELSE 0 END) / 5.0 AS grade_mean
       FROM graded GROUP BY ALL),
cf AS (SELECT company_id, year, avg(confidence) AS confidence FROM cb WHERE class_code IS NOT NULL GROUP BY ALL),
hy AS (
  SELECT w.company_id, w.year, coalesce(g.grade_mean, 0.0) AS grade_mean, k.kscore AS kanitz_score,
         coalesce(c.confidence, 0.0) AS confidence,
         0.3 * coalesce(g.grade_mean, 0.0) + 0.4 * coalesce(k.kscore, 0.0) + 0.3 * 100.0 * coalesce(c.confidence, 0.0)
           AS score
  FROM wide w LEFT JOIN gm g USING (company_id, year) LEFT JOIN kz k USING (company_id, year)
  LEFT JOIN cf c USING (company_id, year)
),
hybrid AS (
  SELECT *, CASE WHEN score >= 85 THEN 'A' WHEN score >= 70 THEN 'B' WHEN score >= 55 THEN 'C'
                 WHEN score >= 40 THEN 'D' ELSE 'E' END AS score_class,
            CASE WHEN score >= 70 THEN 'low' WHEN score >= 50 THEN 'moderate' WHEN score >= 30 THEN 'high'
                 ELSE 'critical' END AS risk
  FROM hy
)"""

HYBRID_SCORE_SQL = _GRADES + _KANITZ + "\nSELECT * FROM hybrid"


def critical_companies(spark: SparkSession, path: str) -> DataFrame:
    """Company-years that are high or critical risk, insolvent, or score below 40."""
    led = Ledger.of(spark, path).stored()
    return peers.critical_companies(_hybrid(led), led.kanitz("published"))


CRITICAL_COMPANIES_SQL = _GRADES + _KANITZ + """
SELECT h.company_id, h.year, h.score, h.risk, k.zone
FROM hybrid h LEFT JOIN kz k USING (company_id, year)
WHERE h.risk IN ('high', 'critical') OR k.zone = 'insolvent' OR h.score < 40
"""


def sector_peer_grading_of(led: Ledger) -> DataFrame:
    led = led.stored()
    vals = peer_values(led)
    hy = peers.hybrid_score(led.wide, peers.grade_by_thresholds(vals, peers.exact_deciles(vals, [*PEER_GROUP, "metric"]),
                                                                 CY, PEER_GROUP),
                            led.kanitz("published"), led.class_sums)
    kz = led.kanitz("published").select(*CY, F.col("factor").alias("kanitz_factor"), "zone")
    bands = ratios.size_bands(led.wide).select(*CY, "band")
    j = hy.join(kz, CY, "left").join(bands, CY, "left").join(company_sector(led.t.companies), CY, "left")
    crit = (
        F.col("risk").isin("high", "critical") | F.coalesce(F.col("zone") == "insolvent", F.lit(False))
        | (F.col("score") < 40)
    )
    return j.select(*CY, "section", "band", "grade_mean", "kanitz_factor", "zone", "score", "score_class", "risk",
                    crit.alias("critical"))


def sector_peer_grading(spark: SparkSession, path: str) -> DataFrame:
    """Hybrid score per company-year with Kanitz factor, zone, sector, band and the critical flag."""
    return sector_peer_grading_of(Ledger.of(spark, path))


SECTOR_PEER_GRADING_SQL = _GRADES + _KANITZ + """
, sec2 AS (SELECT company_id, CAST(period // 100 AS INTEGER) AS year, min(section) AS section FROM companies GROUP BY ALL)
SELECT h.company_id, h.year, s.section,
       CASE WHEN w.assets <= 1000000 THEN 'small' WHEN w.assets <= 10000000 THEN 'medium' ELSE 'large' END AS band,
       h.grade_mean, k.factor AS kanitz_factor, k.zone, h.score, h.score_class, h.risk,
       (h.risk IN ('high', 'critical') OR coalesce(k.zone = 'insolvent', false) OR h.score < 40) AS critical
FROM hybrid h LEFT JOIN kz k USING (company_id, year) LEFT JOIN wide w USING (company_id, year)
LEFT JOIN sec2 s USING (company_id, year)
"""


# ---- filing-level chain ------------------------------------------------------

def _totals(led: Ledger) -> DataFrame:
    return peers.filing_totals_from_labels(led.year_end, led.resolved)


def filing_totals_from_labels(spark: SparkSession, path: str) -> DataFrame:
    """Five totals per filing from its labelled year-end balances."""
    return _totals(Ledger.of(spark, path))


_TOTALS = S.with_ctes(S.CURRENT, S.ACC, S.YEB, S.TAX, S.RULES, S.DICTIONARY, S.RESOLVED) + """
, lab AS (SELECT y.filing_id, y.debit_amount, r.class_code FROM yeb y JOIN resolved r USING (filing_id, code)
          WHERE r.class_code IS NOT NULL),
u AS (SELECT *, split_part(class_code, '.', 1) AS root FROM lab),
totals AS (
  SELECT filing_id,
         CAST(sum(debit_amount) FILTER (WHERE root = '1') AS DECIMAL(38,2)) AS assets,
         CAST(-sum(debit_amount) FILTER (WHERE root = '2') AS DECIMAL(38,2)) AS liabilities,
         CAST(-sum(debit_amount) FILTER (WHERE root = '3') AS DECIMAL(38,2)) AS equity,
         CAST(-sum(debit_amount) FILTER (WHERE root = '4') AS DECIMAL(38,2)) AS revenue,
         CAST(sum(debit_amount) FILTER (WHERE root IN ('5', '6')) AS DECIMAL(38,2)) AS expense,
         count(*) AS rows_used
  FROM u GROUP BY filing_id
),
tot AS (SELECT filing_id, assets, liabilities, equity, revenue, expense,
               CAST(abs(revenue) - abs(expense) AS DECIMAL(38,2)) AS result, rows_used FROM totals),
elig AS (
  SELECT filing_id, assets, gap_pct,
         coalesce(c AND abs(assets) >= 10000 AND gap_pct <= 10, false) AS eligible,
         CASE WHEN coalesce(c AND abs(assets) >= 10000 AND gap_pct <= 10, false) THEN NULL
              WHEN NOT c THEN 'missing_total' WHEN abs(assets) < 10000 THEN 'small_assets' ELSE 'gap' END AS reason
  FROM (SELECT *, (assets IS NOT NULL AND liabilities IS NOT NULL AND equity IS NOT NULL AND revenue IS NOT NULL
                   AND expense IS NOT NULL) AS c,
               CASE WHEN assets <> 0 AND liabilities IS NOT NULL AND equity IS NOT NULL
                    THEN CAST(abs(assets - liabilities - equity) AS DOUBLE) / CAST(abs(assets) AS DOUBLE) * 100.0 END
                 AS gap_pct
        FROM tot) x
),
coarse AS (
  SELECT t.filing_id,
         {r_la} * 100.0 AS debt, {r_ea} * 100.0 AS equity_share, {r_rr} * 100.0 AS margin,
         {r_ra} * 100.0 AS roa, {r_re} * 100.0 AS roe, {r_xr} * 100.0 AS expense_ratio,
         {r_al} AS liquidity_proxy, {r_le} AS debt_to_equity, {r_va} AS asset_turnover, {r_ae} AS leverage,
         {r_vl} AS revenue_to_liabilities
  FROM tot t WHERE t.filing_id IN (SELECT filing_id FROM elig WHERE eligible)
),
coarse2 AS (
  SELECT *, coalesce(abs(debt) > 100, false) OR coalesce(abs(roe) > 200, false) OR coalesce(abs(roa) > 100, false)
              AS extreme
  FROM coarse
)""".format(
    r_la=S.ratio("liabilities", "assets"), r_ea=S.ratio("equity", "assets"), r_rr=S.ratio("result", "revenue"),
    r_ra=S.ratio("result", "assets"), r_re=S.ratio("result", "equity"),
    r_xr=S.ratio("abs(expense)", "abs(revenue)"), r_al=S.ratio("assets", "liabilities"),
    r_le=S.ratio("liabilities", "equity"), r_va=S.ratio("revenue", "assets"), r_ae=S.ratio("assets", "equity"),
    r_vl=S.ratio("revenue", "liabilities"),
)

FILING_TOTALS_FROM_LABELS_SQL = _TOTALS + "\nSELECT * FROM tot"


def _eligibility(led: Ledger) -> DataFrame:
    return validate.filing_eligibility(_totals(led))


def filing_eligibility(spark: SparkSession, path: str) -> DataFrame:
    """Which filings are fit for ratio and peer analysis, with the first failing reason."""
    return _eligibility(Ledger.of(spark, path))


FILING_ELIGIBILITY_SQL = _TOTALS + "\nSELECT * FROM elig"


def _coarse(led: Ledger) -> DataFrame:
    return ratios.coarse_ratios(_totals(led), _eligibility(led))


def coarse_ratios(spark: SparkSession, path: str) -> DataFrame:
    """Ratios from the five labelled totals of eligible filings, flagging extremes."""
    return _coarse(Ledger.of(spark, path))


COARSE_RATIOS_SQL = _TOTALS + "\nSELECT * FROM coarse2"


def _position_grades(led: Ledger) -> DataFrame:
    t = _totals(led).select("filing_id", "assets")
    base = _coarse(led).join(t, "filing_id").withColumn("band", peers.asset_band(F.col("assets")))
    vals = peers.long_metrics(base, ["filing_id", "band"], COARSE_METRICS)
    dec = peers.exact_deciles(vals, ["band", "metric"], 30)
    allv = base.select("filing_id", "band", *[F.col(m).cast("double").alias(m) for m in COARSE_METRICS]).unpivot(
        ["filing_id", "band"], COARSE_METRICS, "metric", "value"
    )
    return peers.grade_by_position(allv, dec, ["filing_id"], ["band"])


def grade_by_position(spark: SparkSession, path: str) -> DataFrame:
    """Decile position of each eligible filing's coarse ratio within its size band, and its grade."""
    return _position_grades(Ledger.of(spark, path)).select("filing_id", "metric", "band", "value", "position", "grade")


_POSITIONS = _TOTALS + """
, pb AS (SELECT c.*, CASE WHEN t.assets <= 1000000 THEN 'small' WHEN t.assets <= 10000000 THEN 'medium'
                          ELSE 'large' END AS band
         FROM coarse2 c JOIN tot t USING (filing_id)),
pv AS (SELECT filing_id, band, 'debt' AS metric, debt AS value FROM pb
       UNION ALL SELECT filing_id, band, 'margin', margin FROM pb
       UNION ALL SELECT filing_id, band, 'roa', roa FROM pb
       UNION ALL SELECT filing_id, band, 'roe', roe FROM pb),
prk AS (SELECT *, row_number() OVER (PARTITION BY band, metric ORDER BY value) AS rn,
               count(*) OVER (PARTITION BY band, metric) AS n FROM pv WHERE value IS NOT NULL),
pdec AS (SELECT band, metric, list(value ORDER BY k) AS deciles
         FROM prk, (SELECT unnest(range(1, 10)) AS k) ks WHERE n >= 30 AND rn = (k * n + 9) // 10
         GROUP BY band, metric),
pos AS (
  SELECT v.filing_id, v.metric, v.band, v.value,
         CAST(CASE WHEN v.value IS NOT NULL AND d.deciles IS NOT NULL
                   THEN 1 + len(list_filter(d.deciles, lambda x: x < v.value)) END AS INTEGER) AS position
  FROM pv v LEFT JOIN pdec d USING (band, metric)
),
posg AS (
  SELECT *, CASE WHEN position IS NULL THEN NULL
                 ELSE CASE WHEN e <= 2 THEN 'very_low' WHEN e <= 3 THEN 'low' WHEN e <= 4 THEN 'below'
                           WHEN e <= 5 THEN 'middle' WHEN e <= 7 THEN 'above' WHEN e <= 8 THEN 'high'
                           ELSE 'very_high' END END AS grade
  FROM (SELECT *, CASE WHEN metric = 'debt' THEN 11 - position ELSE position END AS e FROM pos) x
)"""

GRADE_BY_POSITION_SQL = _POSITIONS + "\nSELECT filing_id, metric, band, value, position, grade FROM posg"


def company_eligibility_grading(spark: SparkSession, path: str) -> DataFrame:
    """One row per eligible filing: band, coarse ratios with their decile grades, extreme flag."""
    led = Ledger.of(spark, path)
    g = _position_grades(led)
    wide = g.groupBy("filing_id").agg(
        F.first("band").alias("band"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in COARSE_METRICS],
        *[F.max(F.when(F.col("metric") == m, F.col("grade"))).alias(f"{m}_grade") for m in COARSE_METRICS],
    )
    ext = _coarse(led).select("filing_id", "extreme")
    return wide.join(ext, "filing_id").select(
        "filing_id", "band", "debt", "debt_grade", "margin", "margin_grade", "roa", "roa_grade", "roe", "roe_grade",
        "extreme",
    )


COMPANY_ELIGIBILITY_GRADING_SQL = _POSITIONS + """
SELECT c.filing_id, max(g.band) AS band,
       max(c.debt) AS debt, max(g.grade) FILTER (WHERE g.metric = 'debt') AS debt_grade,
       max(c.margin) AS margin, max(g.grade) FILTER (WHERE g.metric = 'margin') AS margin_grade,
       max(c.roa) AS roa, max(g.grade) FILTER (WHERE g.metric = 'roa') AS roa_grade,
       max(c.roe) AS roe, max(g.grade) FILTER (WHERE g.metric = 'roe') AS roe_grade,
       bool_or(c.extreme) AS extreme
FROM coarse2 c JOIN posg g USING (filing_id) GROUP BY c.filing_id
"""


def tolerance_report(spark: SparkSession, path: str) -> DataFrame:
    """Equation tolerance sweep reported by the filing-grading job."""
    return validate.tolerance_sweep(Ledger.of(spark, path).equation())
