"""Classification reports: keyword candidates, dictionary fill, summary-account
inheritance, label resolution and bands, coverage and quality reports, and
agreement with reviewer labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import account_tree, classify, labels, prepare, quality, ratios, validate
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.sinks import new_result_dir, write_table
from ledgerlens.sources.tables import load_tables

_LAB = S.with_ctes(*S.LABELS)
_RES = S.with_ctes(*S.LABELS, S.RESOLVED)
_FIN = S.with_ctes(*S.LABELS, S.RESOLVED, S.FINAL)
_ACC = S.with_ctes(*S.LABELS, S.RESOLVED, S.FINAL, S.ACCLAB)
_PAIRS = S.with_ctes(*S.LABELS, S.TRUTH)


def rank_keyword_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Taxonomy nodes scored against each distinct normalised account name, best first."""
    t = load_tables(spark, path)
    return classify.rank_keyword_candidates(prepare.normalize_descriptions(t.accounts), t.taxonomy)


RANK_KEYWORD_CANDIDATES_SQL = f"""
WITH names AS (SELECT DISTINCT {S.norm('name')} AS norm_name FROM accounts),
kw AS (SELECT code, position,
              list_filter(list_transform(keywords, lambda k: {S.norm('k')}), lambda k: k IS NOT NULL) AS kw
       FROM taxonomy),
sc AS (SELECT n.norm_name, k.code, k.position,
              list_sum(list_transform(k.kw, lambda w: CASE WHEN contains(' ' || n.norm_name || ' ', ' ' || w || ' ') THEN 2
                                                     WHEN contains(n.norm_name, w) THEN 1 ELSE 0 END)) AS score
       FROM names n, kw k WHERE n.norm_name IS NOT NULL)
SELECT norm_name, code, CAST(score AS INTEGER) AS score,
       CAST(row_number() OVER (PARTITION BY norm_name ORDER BY score DESC, position) AS INTEGER) AS rank
FROM sc WHERE score > 0
"""


def dictionary_classification(spark: SparkSession, path: str) -> DataFrame:
    """Rule classes with open accounts filled from the first firing dictionary rule."""
    return Ledger.of(spark, path).dictionary


DICTIONARY_CLASSIFICATION_SQL = _LAB + "SELECT * FROM dcls"


def inherit_from_children(spark: SparkSession, path: str) -> DataFrame:
    """Majority class of the classified leaf children of each summary account."""
    led = Ledger.of(spark, path)
    return labels.inherit_from_children(led.classes, led.t.accounts)


INHERIT_FROM_CHILDREN_SQL = S.with_ctes(S.ACC, S.TAX, S.RULES) + """
, kids AS (SELECT DISTINCT filing_id, code, parent_code FROM accounts
           WHERE is_leaf AND code IS NOT NULL AND parent_code IS NOT NULL),
lab AS (SELECT k.filing_id, k.parent_code, r.class_code FROM kids k JOIN rules r USING (filing_id, code)
        WHERE r.class_code IS NOT NULL
          AND EXISTS (SELECT 1 FROM accounts a WHERE a.filing_id = k.filing_id AND a.code = k.parent_code
                      AND NOT a.is_leaf)),
v AS (SELECT filing_id, parent_code, class_code, count(*) AS n FROM lab GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY filing_id, parent_code ORDER BY n DESC, class_code) AS rn,
             sum(n) OVER (PARTITION BY filing_id, parent_code) AS children FROM v)
SELECT filing_id, parent_code AS code, class_code, CAST(children AS INTEGER) AS children, CAST(n AS INTEGER) AS votes
FROM b WHERE rn = 1
"""


def resolve_best_label(spark: SparkSession, path: str) -> DataFrame:
    """One label per account from reviewer and rule candidates."""
    return Ledger.of(spark, path).resolved


RESOLVE_BEST_LABEL_SQL = _RES + "SELECT * FROM resolved"


def finalize_labels(spark: SparkSession, path: str) -> DataFrame:
    """Deepest class reached, depth reached and confidence band per labelled account."""
    return Ledger.of(spark, path).finalized


FINALIZE_LABELS_SQL = _FIN + "SELECT * FROM final"


def check_nature(spark: SparkSession, path: str) -> DataFrame:
    """Whether each account's declared nature agrees with its rule class."""
    return validate.check_nature(Ledger.of(spark, path).classes)[0]


CHECK_NATURE_SQL = S.with_ctes(S.ACC, S.TAX, S.RULES) + """
SELECT filing_id, code, nature, class_code,
       CASE WHEN class_code IS NULL OR nature IS NULL THEN NULL
            WHEN nature = '01' AND level1 = '1' THEN true WHEN nature = '02' AND level1 = '2' THEN true
            WHEN nature = '03' AND level1 = '3' THEN true WHEN nature = '04' AND level1 IN ('4', '5', '6') THEN true
            ELSE false END AS agrees
FROM rules
"""


def _acc(led: Ledger) -> DataFrame:
    return quality.accounts_with_labels(led.classes, led.finalized, led.t.filings)


def classification_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Share of leaf accounts reaching each taxonomy level: overall, by year, by state."""
    return quality.coverage(_acc(Ledger.of(spark, path)))


CLASSIFICATION_COVERAGE_SQL = _ACC + """
, g AS (
  SELECT CASE WHEN grouping(year) = 1 AND grouping(state) = 1 THEN 'all'
              WHEN grouping(state) = 1 THEN 'year' ELSE 'state' END AS grouping,
         year, state, count(*) AS accounts,
         count(*) FILTER (WHERE depth_reached >= 1) AS level1, count(*) FILTER (WHERE depth_reached >= 2) AS level2,
         count(*) FILTER (WHERE depth_reached >= 3) AS level3, avg(confidence) AS mean_confidence
  FROM acclab GROUP BY GROUPING SETS ((), (year), (state))
)
SELECT grouping, year, state, accounts, level1, level1 * 1.0 / accounts AS level1_share, level2,
       level2 * 1.0 / accounts AS level2_share, level3, level3 * 1.0 / accounts AS level3_share, mean_confidence
FROM g
"""


def coverage_funnel(spark: SparkSession, path: str) -> DataFrame:
    """By account depth, the share reaching each class level out of the level before."""
    led = Ledger.of(spark, path)
    return quality.coverage_funnel(_acc(led), led.facts)


COVERAGE_FUNNEL_SQL = _ACC + """
, d AS (SELECT a.*, c.depth FROM acclab a LEFT JOIN acc c USING (filing_id, code)),
g AS (SELECT depth, count(*) AS accounts, count(*) FILTER (WHERE depth_reached >= 1) AS reached1,
             count(*) FILTER (WHERE depth_reached >= 2) AS reached2,
             count(*) FILTER (WHERE depth_reached >= 3) AS reached3 FROM d GROUP BY depth)
SELECT depth, accounts, reached1, reached2, reached3,
       CASE WHEN accounts > 0 THEN reached1 * 1.0 / accounts END AS step1,
       CASE WHEN reached1 > 0 THEN reached2 * 1.0 / reached1 END AS step2,
       CASE WHEN reached2 > 0 THEN reached3 * 1.0 / reached2 END AS step3
FROM g
"""


def method_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Accounts and filings decided by each labelling method."""
    led = Ledger.of(spark, path)
    return quality.method_breakdown(led.resolved, led.classes)


METHOD_BREAKDOWN_SQL = _RES + """
, rows AS (
  SELECT filing_id, code, coalesce(method, 'none') AS method, confidence FROM resolved
  UNION ALL
  SELECT filing_id, code, 'none', NULL FROM rules r
  WHERE class_code IS NULL AND NOT EXISTS (SELECT 1 FROM resolved x WHERE x.filing_id = r.filing_id AND x.code = r.code)
)
SELECT method, count(*) AS accounts, count(DISTINCT filing_id) AS filings,
       count(*) * 1.0 / sum(count(*)) OVER () AS share,
       CASE WHEN method <> 'none' THEN avg(confidence) END AS mean_confidence
FROM rows GROUP BY method
"""


def class_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Per class: accounts, filings, share, mean year-end value, confidence and code shapes."""
    led = Ledger.of(spark, path)
    return quality.class_distribution(led.resolved, led.year_end, prepare.code_features(led.t.accounts))


def filing_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Per filing: accounts by level and band, equation result and a coverage grade."""
    led = Ledger.of(spark, path)
    return quality.filing_scorecard(_acc(led), led.current, led.equation())


def filing_scorecard_by_sector(spark: SparkSession, path: str) -> DataFrame:
    """The filing scorecard rolled up by registry section and size band."""
    led = Ledger.of(spark, path)
    card = quality.filing_scorecard(_acc(led), led.current, led.equation())
    return quality.scorecard_by_sector(card, led.t.filings, led.t.companies, ratios.size_bands(led.wide))


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per year and state, the headline measures of a classification run."""
    led = Ledger.of(spark, path)
    acc = _acc(led)
    card = quality.filing_scorecard(acc, led.current, led.equation())
    return quality.run_summary(card, led.current, acc, led.t.reviewed_labels)


def review_queue(spark: SparkSession, path: str, min_confidence: float = 0.7) -> DataFrame:
    """Accounts a person should review: unclassified or below the confidence threshold."""
    return quality.review_queue(_acc(Ledger.of(spark, path)), min_confidence)


REVIEW_QUEUE_SQL = _ACC + """
SELECT filing_id, code, norm_name, nature, final_class, confidence,
       CASE WHEN final_class IS NULL THEN 'unclassified' ELSE 'low_confidence' END AS reason
FROM acclab WHERE final_class IS NULL OR confidence IS NULL OR confidence < 0.7
"""


def unclassified_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Rule misses by code shape, nature and likely cause."""
    led = Ledger.of(spark, path)
    return quality.unclassified_patterns(led.classes, prepare.code_features(led.t.accounts))


UNCLASSIFIED_PATTERNS_SQL = S.with_ctes(S.ACC, S.TAX, S.RULES) + """
, m AS (
  SELECT r.filing_id, r.nature,
         CASE WHEN regexp_full_match(r.code, '[0-9]+(\\.[0-9]+){2,}') THEN 'dotted'
              WHEN starts_with(r.code, 'BP') THEN 'bp' WHEN starts_with(r.code, 'DRE') THEN 'dre'
              WHEN regexp_full_match(r.code, '[0-9]+') THEN 'digits' ELSE 'other' END AS shape,
         CASE WHEN regexp_matches(r.code, '[A-Za-z]') THEN 'letters'
              WHEN substr(r.code, 1, 1) NOT IN ('1', '2', '3') THEN 'non_standard_first_digit'
              ELSE 'other' END AS cause
  FROM rules r WHERE r.class_code IS NULL
)
SELECT shape, nature, cause, count(*) AS misses, count(DISTINCT filing_id) AS filings,
       count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM m GROUP BY shape, nature, cause
"""


def unlabelled_balances(spark: SparkSession, path: str) -> DataFrame:
    """Year-end balances without any label, by nature and debit/credit side."""
    led = Ledger.of(spark, path)
    return quality.unlabelled_balances(led.year_end, led.resolved)


UNLABELLED_BALANCES_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB, S.TAX, S.RULES, S.DICTIONARY, S.RESOLVED) + """
SELECT nature, CASE WHEN debit_amount > 0 THEN 'D' WHEN debit_amount < 0 THEN 'C' ELSE 'zero' END AS side,
       count(*) AS rows, count(DISTINCT filing_id) AS filings, CAST(sum(abs(debit_amount)) AS DECIMAL(38,2)) AS abs_value
FROM yeb y
WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.filing_id = y.filing_id AND r.code = y.code
                  AND r.class_code IS NOT NULL)
GROUP BY ALL
"""


def accuracy_by_level(spark: SparkSession, path: str) -> DataFrame:
    """Agreement of rule labels with reviewer labels at each taxonomy level."""
    led = Ledger.of(spark, path)
    return quality.accuracy_by_level(led.reviews, led.dictionary, led.tax)


ACCURACY_BY_LEVEL_SQL = _PAIRS + """
, j AS (SELECT t.label, d.class_code AS pred FROM truth t JOIN dcls d USING (filing_id, code)),
lv AS (SELECT unnest([1, 2, 3]) AS level),
x AS (SELECT lv.level, ta.l AS t, pa.l AS p
      FROM j CROSS JOIN lv
      LEFT JOIN (SELECT tanc.code, lv2.level, CASE lv2.level WHEN 1 THEN l1 WHEN 2 THEN l2 ELSE l3 END AS l
                 FROM tanc, (SELECT unnest([1, 2, 3]) AS level) lv2) ta ON ta.code = j.label AND ta.level = lv.level
      LEFT JOIN (SELECT tanc.code, lv3.level, CASE lv3.level WHEN 1 THEN l1 WHEN 2 THEN l2 ELSE l3 END AS l
                 FROM tanc, (SELECT unnest([1, 2, 3]) AS level) lv3) pa ON pa.code = j.pred AND pa.level = lv.level)
SELECT CAST(level AS INTEGER) AS level, count(*) FILTER (WHERE t IS NOT NULL) AS compared,
       count(*) FILTER (WHERE t IS NOT NULL AND t = p) AS hits,
       CASE WHEN count(*) FILTER (WHERE t IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE t IS NOT NULL AND t = p) * 1.0 / count(*) FILTER (WHERE t IS NOT NULL) END
         AS accuracy
FROM x GROUP BY level
"""


def _pairs(led: Ledger) -> DataFrame:
    return quality.label_pairs(led.reviews, led.dictionary)


def classification_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of rule labels against reviewer labels."""
    return quality.classification_metrics(_pairs(Ledger.of(spark, path)))


CLASSIFICATION_METRICS_SQL = _PAIRS + """
, pc AS (
  SELECT c.truth AS c, count(*) AS support,
         count(*) FILTER (WHERE p.truth = p.prediction) AS hits,
         (SELECT count(*) FROM pairs q WHERE q.prediction = c.truth) AS predicted
  FROM (SELECT DISTINCT truth FROM pairs) c JOIN pairs p ON p.truth = c.truth GROUP BY c.truth
),
m AS (SELECT *, CASE WHEN predicted > 0 THEN hits * 1.0 / predicted ELSE 0.0 END AS p, hits * 1.0 / support AS r
      FROM pc)
SELECT sum(support) AS pairs, sum(hits) * 1.0 / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS weighted_precision, sum(r * support) / sum(support) AS weighted_recall,
       sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END * support) / sum(support) AS weighted_f1
FROM m
"""


def per_class_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Support, hits, precision, recall and F1 per class."""
    return quality.per_class_metrics(_pairs(Ledger.of(spark, path)))


PER_CLASS_METRICS_SQL = _PAIRS + """
, cls AS (SELECT truth AS c FROM pairs UNION SELECT prediction FROM pairs),
g AS (SELECT c AS class_code,
             (SELECT count(*) FROM pairs WHERE truth = c) AS support,
             (SELECT count(*) FROM pairs WHERE prediction = c) AS predicted,
             (SELECT count(*) FROM pairs WHERE truth = c AND prediction = c) AS hits
      FROM cls WHERE c <> 'none'),
m AS (SELECT *, CASE WHEN predicted > 0 THEN hits * 1.0 / predicted END AS precision,
             CASE WHEN support > 0 THEN hits * 1.0 / support END AS recall FROM g)
SELECT class_code, support, predicted, hits, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def confusion_matrix(spark: SparkSession, path: str, top: int = 15) -> DataFrame:
    """Counts and row shares of truth versus prediction among the most frequent classes."""
    return quality.confusion_matrix(_pairs(Ledger.of(spark, path)), top)


CONFUSION_MATRIX_SQL = _PAIRS + """
, n AS (SELECT truth, count(*) AS n FROM pairs GROUP BY truth),
top AS (SELECT truth, n FROM n ORDER BY n DESC, truth LIMIT 15)
SELECT p.truth, p.prediction, count(*) AS count, count(*) * 1.0 / max(t.n) AS row_share
FROM pairs p JOIN top t USING (truth) GROUP BY p.truth, p.prediction
"""


def top_confusions(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The most common wrong (truth, prediction) pairs."""
    return quality.top_confusions(_pairs(Ledger.of(spark, path)), k)


TOP_CONFUSIONS_SQL = _PAIRS + """
, w AS (SELECT truth, prediction, count(*) AS count FROM pairs WHERE truth <> prediction GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, truth, prediction) AS INTEGER) AS rank, truth, prediction, count,
       count * 1.0 / sum(count) OVER () AS share
FROM w ORDER BY count DESC, truth, prediction LIMIT 10
"""


CLASS_DISTRIBUTION_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB, S.TAX, S.RULES, S.DICTIONARY, S.RESOLVED) + """
, shp AS (
  SELECT DISTINCT filing_id, code,
         CASE WHEN regexp_full_match(code, '[0-9]+(\\.[0-9]+){2,}') THEN 'dotted'
              WHEN starts_with(code, 'BP') THEN 'bp' WHEN starts_with(code, 'DRE') THEN 'dre'
              WHEN regexp_full_match(code, '[0-9]+') THEN 'digits' ELSE 'other' END AS shape
  FROM accounts WHERE code IS NOT NULL
),
j AS (SELECT r.*, y.debit_amount, s.shape FROM resolved r LEFT JOIN yeb y USING (filing_id, code)
      LEFT JOIN shp s USING (filing_id, code) WHERE r.class_code IS NOT NULL)
SELECT class_code, count(*) AS accounts, count(DISTINCT filing_id) AS filings,
       count(*) * 1.0 / sum(count(*)) OVER () AS share, avg(CAST(abs(debit_amount) AS DOUBLE)) AS mean_abs_value,
       avg(confidence) AS mean_confidence,
       list_sort(list(DISTINCT shape) FILTER (WHERE shape IS NOT NULL)) AS shapes
FROM j GROUP BY class_code
"""

_SCORECARD = S.with_ctes(*S.SCORES, S.DICTIONARY, S.RESOLVED, S.FINAL, S.ACCLAB) + """
, card AS (
  SELECT a.filing_id, count(*) AS accounts, count(*) FILTER (WHERE depth_reached >= 1) AS classified,
         count(*) FILTER (WHERE depth_reached >= 3) AS at_level3,
         count(*) FILTER (WHERE band IN ('very_high', 'high')) AS high_confidence,
         count(*) FILTER (WHERE depth_reached >= 1) * 100.0 / count(*) AS coverage,
         CAST(max(depth_reached) AS INTEGER) AS max_depth
  FROM acclab a GROUP BY a.filing_id
),
card2 AS (
  SELECT c.*, e.valid AS balanced,
         CASE WHEN coverage >= 95 THEN 'A' WHEN coverage >= 90 THEN 'B' WHEN coverage >= 80 THEN 'C'
              WHEN coverage >= 70 THEN 'D' ELSE 'E' END AS grade
  FROM card c LEFT JOIN cur k USING (filing_id) LEFT JOIN equation e ON e.company_id = k.company_id AND e.year = k.year
)"""

FILING_SCORECARD_SQL = _SCORECARD + """
SELECT filing_id, accounts, classified, at_level3, high_confidence, coverage, max_depth, balanced, grade FROM card2
"""

RUN_SUMMARY_SQL = _SCORECARD + """
, rev AS (SELECT a.filing_id, count(*) AS n FROM acclab a
          WHERE EXISTS (SELECT 1 FROM reviewed_labels r WHERE r.filing_id = a.filing_id AND r.code = a.code)
          GROUP BY a.filing_id)
SELECT k.year, k.state, count(*) AS filings, count(DISTINCT k.company_id) AS companies,
       CAST(sum(c.accounts) AS BIGINT) AS accounts, CAST(sum(c.classified) AS BIGINT) AS classified,
       sum(c.classified) * 100.0 / sum(c.accounts) AS coverage, avg(c.coverage) AS mean_filing_coverage,
       count(*) FILTER (WHERE c.grade = 'A') AS filings_graded_a, count(*) FILTER (WHERE c.balanced) AS balanced_filings,
       count(*) FILTER (WHERE NOT c.balanced) AS unbalanced_filings, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS reviewed_accounts
FROM card2 c JOIN cur k USING (filing_id) LEFT JOIN rev r USING (filing_id)
GROUP BY k.year, k.state
"""


def merge_label_sources(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """A class for every account of every chart, from its own label or from the accounts around it.

    Stores the classes below ``labels`` and the accounts that each source decided below ``sources``.
    """
    led = Ledger.of(spark, path)
    own = led.resolved.where(F.col("method").isin("review", "dictionary", "rules"))
    merged = account_tree.merge_label_sources(led.t.accounts, own)
    out = out or new_result_dir(spark, "merged-labels", path)
    stored = spark.read.schema(merged.schema).parquet(write_table(merged, f"{out}/labels"))
    write_table(stored.groupBy("source").agg(F.count(F.lit(1)).alias("accounts")), f"{out}/sources")
    return stored


MERGE_LABEL_SOURCES_SQL = _RES + """, tree AS (
  SELECT filing_id, code, min(parent_code) AS parent, min(nature) AS nature FROM accounts WHERE code IS NOT NULL GROUP BY ALL),
way AS (
  SELECT t.filing_id, t.code, p.code AS above, 1 AS steps FROM tree t JOIN tree p ON p.filing_id = t.filing_id AND p.code = t.parent
  UNION ALL
  SELECT w.filing_id, w.code, p.code, w.steps + 1 FROM way w JOIN tree t ON t.filing_id = w.filing_id AND t.code = w.above
  JOIN tree p ON p.filing_id = t.filing_id AND p.code = t.parent WHERE w.steps < 20),
over_ AS (SELECT filing_id, code, above, min(steps) AS steps FROM way WHERE code <> above GROUP BY ALL),
own AS (SELECT filing_id, code, class_code FROM resolved WHERE method IN ('review', 'dictionary', 'rules')),
below AS (SELECT filing_id, above AS code, class_code FROM over_ JOIN own USING (filing_id, code) GROUP BY filing_id, above, class_code
          QUALIFY row_number() OVER (PARTITION BY filing_id, above ORDER BY count(*) DESC, class_code) = 1),
near AS (SELECT t.*, o.class_code AS own, b.class_code AS below FROM tree t LEFT JOIN own o USING (filing_id, code)
         LEFT JOIN below b USING (filing_id, code)),
above AS (SELECT v.filing_id, v.code, coalesce(n.own, n.below) AS class_code FROM over_ v
          JOIN near n ON n.filing_id = v.filing_id AND n.code = v.above WHERE coalesce(n.own, n.below) IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY v.filing_id, v.code ORDER BY v.steps) = 1)
SELECT filing_id, code,
       coalesce(own, below, a.class_code, CASE nature WHEN '01' THEN '1' WHEN '02' THEN '2' WHEN '03' THEN '3' END) AS class_code,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN below IS NOT NULL THEN 'below' WHEN a.class_code IS NOT NULL THEN 'above'
            WHEN nature IN ('01', '02', '03') THEN 'nature' END AS source
FROM near LEFT JOIN above a USING (filing_id, code)
"""
