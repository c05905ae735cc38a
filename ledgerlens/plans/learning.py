"""Training data, account classifiers, risk models and their evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import learning, models
from ledgerlens.operators.clustering import stage
from ledgerlens.operators.taxonomy import NATURE_ROOTS
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.audit import panel_of
from ledgerlens.plans.ledger import Ledger, table_stamp
from ledgerlens.sources.workspace import scoped_dir

KEY = ["filing_id", "code"]
LEVELS = (1, 2, 3)


def training_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Rule-labelled accounts trustworthy enough to train on."""
    led = Ledger.of(spark, path)
    return learning.training_candidates(led.finalized, led.current, led.equation(), led.tax)


TRAINING_CANDIDATES_SQL = S.with_ctes(*S.SCORES, S.DICTIONARY, S.RESOLVED, S.FINAL) + """
, fbal AS (SELECT c.filing_id, e.valid AS balanced FROM cur c JOIN equation e USING (company_id, year))
SELECT f.filing_id, f.code, f.final_class, f.band, b.balanced,
       coalesce(f.band IN ('very_high', 'high') AND t.level >= 2 AND b.balanced, false) AS trusted
FROM final f LEFT JOIN fbal b USING (filing_id) LEFT JOIN taxonomy t ON t.code = f.final_class
"""


def stratified_sample(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """At most n reviewed accounts per class, chosen by key hash."""
    led = Ledger.of(spark, path)
    return learning.stratified_sample(led.reviews.select("filing_id", "code", "label"), n)


def split_dataset(spark: SparkSession, path: str, weights=(0.70, 0.15, 0.15), stratify: bool = False) -> DataFrame:
    """Reviewed accounts split into train, validation and test by key hash rank."""
    led = Ledger.of(spark, path)
    return learning.split_dataset(led.reviews.select("filing_id", "code", "label"), weights, stratify)


def _features(led: Ledger, only: DataFrame | None = None) -> DataFrame:
    from ledgerlens.operators.prepare import year_end_balances

    yeo = year_end_balances(led.t.balances, led.facts, led.current, led.filing_rows, keep_opening=True, only=only)
    return learning.account_features(led.classes, led.facts, yeo, led.tax)


def account_features(spark: SparkSession, path: str) -> DataFrame:
    """Model features of every leaf account."""
    return _features(Ledger.of(spark, path))


def _features_sql() -> str:
    return S.with_ctes(S.CURRENT, S.ACC, S.TAX, S.RULES) + f"""
, fb AS (SELECT DISTINCT * FROM balances WHERE filing_id IN (SELECT filing_id FROM cur)),
flast AS (SELECT filing_id, max(sub_period) AS sp FROM fb GROUP BY filing_id),
yo AS (SELECT b.filing_id, b.code, {S.debit('b.closing', 'b.closing_dc')} AS c, {S.debit('b.opening', 'b.opening_dc')} AS o
       FROM fb b JOIN flast l ON b.filing_id = l.filing_id AND b.sub_period = l.sp),
par AS (SELECT filing_id, code, bool_or(parent_code IS NOT NULL) AS has_parent FROM accounts WHERE code IS NOT NULL
        GROUP BY ALL),
lv AS (SELECT list(kw ORDER BY position) AS kws FROM tleaf)
SELECT r.filing_id, r.code, CAST(coalesce(a.depth, 0) AS INTEGER) AS depth, CAST(length(r.code) AS INTEGER) AS code_length,
       CAST(coalesce(length(r.norm_name), 0) AS INTEGER) AS name_length,
       contains(r.code, '.') AS has_dot, contains(r.code, '-') AS has_dash, contains(r.code, ' ') AS has_space,
       coalesce(r.nature, 'unknown') AS nature,
       coalesce(CAST(abs(y.o) AS DOUBLE), 0.0) AS abs_opening, coalesce(CAST(abs(y.c) AS DOUBLE), 0.0) AS abs_closing,
       coalesce(CAST(abs(y.c) AS DOUBLE), 0.0) - coalesce(CAST(abs(y.o) AS DOUBLE), 0.0) AS change,
       coalesce(p.has_parent, false) AS has_parent,
       CASE WHEN coalesce(CAST(abs(y.o) AS DOUBLE), 0.0) = 0 THEN 0.0
            ELSE CAST(abs(y.c) AS DOUBLE) / CAST(abs(y.o) AS DOUBLE) END AS closing_to_opening,
       ln(1 + coalesce(CAST(abs(y.c) AS DOUBLE), 0.0)) AS log_closing,
       list_transform(lv.kws, lambda k: CAST(len(list_filter(k, lambda w: contains(r.norm_name, w))) AS INTEGER))
         AS keyword_hits
FROM rules r LEFT JOIN acc a USING (filing_id, code) LEFT JOIN yo y USING (filing_id, code)
LEFT JOIN par p USING (filing_id, code) CROSS JOIN lv
"""


ACCOUNT_FEATURES_SQL = _features_sql()


def interaction_features(spark: SparkSession, path: str) -> DataFrame:
    """Combined model features of every leaf account."""
    product = lambda a, b: F.col(a).cast("long") * F.col(b)
    return account_features(spark, path).select(
        "filing_id", "code", "closing_to_opening", product("depth", "name_length").alias("depth_by_name_length"),
        product("depth", "code_length").alias("depth_by_code_length"), F.log1p("abs_opening").alias("log_opening"),
        "log_closing", F.abs(F.col("abs_closing") - F.col("abs_opening")).alias("abs_change"))


INTERACTION_FEATURES_SQL = f"""
SELECT filing_id, code, CASE WHEN abs_opening = 0 THEN 0 ELSE abs_closing / abs_opening END AS closing_to_opening,
       CAST(depth AS BIGINT) * name_length AS depth_by_name_length,
       CAST(depth AS BIGINT) * code_length AS depth_by_code_length,
       ln(1 + abs_opening) AS log_opening, ln(1 + abs_closing) AS log_closing, abs(abs_closing - abs_opening) AS abs_change
FROM ({ACCOUNT_FEATURES_SQL}) x
"""


def class_weights(spark: SparkSession, path: str, cap: float = 10.0, min_n: int = 0) -> DataFrame:
    """Capped inverse-frequency weight per training class."""
    return learning.class_weights(Ledger.of(spark, path).reviews, cap, min_n)


CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT filing_id, code, label FROM (
  SELECT *, row_number() OVER (PARTITION BY filing_id, code ORDER BY reviewed_at DESC, label) AS rn
  FROM reviewed_labels) x WHERE rn = 1),
c AS (SELECT label, count(*) AS rows FROM t GROUP BY label)
SELECT label, rows, least(10.0, (SELECT sum(rows) FROM c) * 1.0 / ((SELECT count(*) FROM c) * rows)) AS weight,
       (SELECT max(rows) FROM c) * 1.0 / (SELECT min(rows) FROM c) AS imbalance
FROM c
"""


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    """AUC and accuracy of each risk score component against the high-risk class."""
    return learning.roc_auc(Ledger.of(spark, path).t.risk_scores,
                            ["score", "equation_score", "evidence_score", "financial_score"])


def _roc_sql() -> str:
    parts = []
    for s in ["score", "equation_score", "evidence_score", "financial_score"]:
        parts.append(f"""SELECT '{s}' AS scorer, {s} AS v, label FROM d WHERE {s} IS NOT NULL""")
    return """
WITH d AS (SELECT DISTINCT *, CASE WHEN risk_class IN ('high', 'critical') THEN 1 ELSE 0 END AS label FROM risk_scores),
l AS (""" + " UNION ALL ".join(parts) + """),
pv AS (SELECT scorer, v, sum(label) AS pos, count(*) - sum(label) AS neg FROM l GROUP BY ALL),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY scorer ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM pv),
a AS (SELECT scorer, sum(pos * (coalesce(below, 0) + 0.5 * neg)) AS c, sum(pos) AS p, sum(neg) AS n FROM cum GROUP BY ALL),
acc AS (SELECT scorer, avg(CASE WHEN (v >= 5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy FROM l GROUP BY ALL)
SELECT a.scorer, CAST(a.p AS BIGINT) AS positives, CAST(a.n AS BIGINT) AS negatives,
       CASE WHEN a.p > 0 AND a.n > 0 THEN a.c / (a.p * a.n) END AS auc, acc.accuracy
FROM a JOIN acc USING (scorer)
"""


ROC_AUC_SQL = _roc_sql()


# ---- account classifiers ------------------------------------------------------

def _labelled_names(led: Ledger) -> DataFrame:
    """Latest review per account with its normalised name and the split."""
    rev = stage(led.reviews.select("filing_id", "code", "label"))
    names = led.of_accounts(rev.select(*KEY)).classes.select("filing_id", "code", "norm_name")
    j = stage(rev.join(names, KEY).where(F.col("norm_name").isNotNull()))
    return learning.split_dataset(j, (0.70, 0.15, 0.15), stratify=False)


def fit_text_classifier_of(led: Ledger, model_dir: str | None = None) -> DataFrame:
    spark = led.spark
    base = _labelled_names(led).persist()
    out = []
    root = model_dir or scoped_dir(spark, "text-models", led.t.root)
    for level in LEVELS:
        d = base.withColumn("target", models.level_target(led.tax, "label", level)).where(F.col("target").isNotNull())
        train = d.where(F.col("split") == "train")
        model = models.LabelledModel.fit(models.text_pipeline(), train)
        model.save(f"{root}/level{level}")
        test = d.where(F.col("split") == "test")
        pred = models.with_prediction(model, test)
        out.append(pred.select("filing_id", "code", F.lit(level).alias("level"), F.col("target").alias("label"),
                               F.col("prediction_label").alias("prediction"),
                               F.col("probability_top").alias("probability")))
    return reduce(DataFrame.unionByName, out)


def fit_text_classifier(spark: SparkSession, path: str) -> DataFrame:
    """Per-level text classifiers on account names; predictions for the held-out test accounts."""
    return fit_text_classifier_of(Ledger.of(spark, path))


def _training_rows(led: Ledger, min_n: int = 200) -> DataFrame:
    """Reviewed accounts with their features and split; rare classes dropped unless fewer than two would remain.

    Features are made for the reviewed accounts only, and once: the split and every model read the stored rows.
    """
    rev = stage(led.reviews.select("filing_id", "code", "label"))
    reviewed = led.of_accounts(rev.select(*KEY))
    feats = models.prepare_account_rows(_features(reviewed, rev.select(*KEY)), reviewed.classes)
    j = stage(rev.join(feats, KEY))
    counts = j.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    keep = counts.where(F.col("n") >= min_n)
    if keep.count() >= 2:
        j = j.join(F.broadcast(keep.select("label")), "label", "left_semi")
    return learning.split_dataset(j, (0.70, 0.15, 0.15), stratify=False)


def model_root(led: Ledger, kind: str = "account-models") -> str:
    """Folder of the models learnt from these tables as they are now; changed tables have another one."""
    return scoped_dir(led.spark, kind, f"{led.t.root} {table_stamp(led.spark, led.t.root)}")


def train_account_classifier_of(led: Ledger, model_dir: str | None = None) -> DataFrame:
    spark = led.spark
    root = model_dir or model_root(led)
    rows = _training_rows(led).persist()
    stats = []
    for level in (*LEVELS, "leaf"):
        d = rows.withColumn("target", models.level_target(led.tax, "label", level)).where(F.col("target").isNotNull())
        model = models.LabelledModel.fit(models.account_pipeline("forest", *models.FOREST_BASE),
                                         d.where(F.col("split") == "train"))
        model.save(f"{root}/{level if level == 'leaf' else f'level{level}'}")
        if level == "leaf":
            continue
        pred = models.with_prediction(model, d)
        for split in ("train", "validation", "test"):
            m = models.metrics_of(pred.where(F.col("split") == split))
            stats.append((level, split, m["rows"], m["classes"], m["accuracy"], m["f1"], m["majority"]))
    schema = "level int, split string, rows bigint, classes int, accuracy double, weighted_f1 double, " \
             "majority_accuracy double"
    return spark.createDataFrame(stats, schema)


def train_account_classifier(spark: SparkSession, path: str) -> DataFrame:
    """Train, validate and save the per-level account classifiers; metrics per level and split."""
    return train_account_classifier_of(Ledger.of(spark, path))


def account_model(led: Ledger) -> models.LabelledModel:
    """The saved account classifier; it is trained first where these tables have none."""
    root = model_root(led)
    if not models.LabelledModel.saved(led.spark, f"{root}/leaf"):
        train_account_classifier_of(led, root)
    return models.LabelledModel.load(f"{root}/leaf")


def _allowed_leaves(led: Ledger) -> F.Column:
    """Per row, the taxonomy leaves its nature allows (null nature allows none)."""
    e = F.lit(None).cast("array<string>")
    for nat, roots in NATURE_ROOTS.items():
        leaves = [n.code for n in led.tax.leaves(tuple(roots))]
        e = F.when(F.col("nature") == nat, F.array(*[F.lit(x) for x in leaves])).otherwise(e)
    return e


def score_all_lines_of(led: Ledger, model: models.LabelledModel, threshold: float = 0.7) -> DataFrame:
    feats = models.prepare_account_rows(_features(led), led.classes)
    pred = models.with_prediction(model, feats)
    rules = led.classes.select("filing_id", "code", F.col("class_code").alias("rule_class"))
    j = pred.select("filing_id", "code", "prediction_label", "probability_top").join(rules, KEY, "left")
    rule_level = led.tax.level_expr("rule_class")
    below = F.coalesce(rule_level >= 2, F.lit(False))
    use_model = ~below & (F.col("probability_top") >= threshold)
    final = F.when(below, F.col("rule_class")).when(use_model, F.col("prediction_label")).otherwise(F.col("rule_class"))
    source = F.when(below, "rules").when(use_model, "model").otherwise("nature")
    return j.select("filing_id", "code", F.col("prediction_label").alias("predicted"),
                    F.col("probability_top").alias("probability"), final.alias("final_class"), source.alias("source"))


def score_all_lines(spark: SparkSession, path: str) -> DataFrame:
    """Saved classifier applied to every leaf account and merged with rule labels."""
    led = Ledger.of(spark, path)
    return score_all_lines_of(led, account_model(led))


def classify_chart_accounts_of(led: Ledger, model: models.LabelledModel, threshold: float = 0.7) -> DataFrame:
    feats = models.prepare_account_rows(_features(led), led.classes)
    pred = models.with_prediction(model, feats.withColumn("_allowed", _allowed_leaves(led)), F.col("_allowed"))
    rules = led.classes.select("filing_id", "code", "class_code", "confidence")
    j = rules.join(pred.select("filing_id", "code", "prediction_label", "probability_top"), KEY, "left")
    below = F.coalesce(led.tax.level_expr("class_code") >= 2, F.lit(False))
    use_model = ~below & F.coalesce(F.col("probability_top") >= threshold, F.lit(False))
    return j.select(
        "filing_id", "code",
        F.when(use_model, F.col("prediction_label")).otherwise(F.col("class_code")).alias("class_code"),
        F.when(below, "rules").when(use_model, "model").when(F.col("class_code").isNotNull(), "nature")
        .alias("method"),
        F.when(use_model, F.col("probability_top")).otherwise(F.col("confidence")).alias("confidence"),
    )


def classify_chart_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Rules first, then the account model fills open accounts when confident enough."""
    led = Ledger.of(spark, path)
    return classify_chart_accounts_of(led, account_model(led))


# ---- model selection -----------------------------------------------------------

CANDIDATES = ["forest_unweighted", "forest_weight_cap10", "forest_weight_cap15", "forest_rare_dropped", "logistic"]


def _fit_candidate(name: str, rows: DataFrame) -> models.LabelledModel:
    """One candidate fitted on ``rows``, with its own class weights or without rare classes."""
    if name == "logistic":
        return models.LabelledModel.fit(models.account_pipeline("logistic"), rows)
    trees, depth, leaf = models.FOREST_TUNED
    weight = None
    if name.startswith("forest_weight_cap"):
        w = learning.class_weights(rows.select(F.col("target").alias("label")), float(name.removeprefix("forest_weight_cap")))
        rows, weight = rows.join(w.select(F.col("label").alias("target"), "weight"), "target"), "weight"
    if name == "forest_rare_dropped":
        keep = rows.groupBy("target").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 200)
        if keep.count() >= 2:
            rows = rows.join(keep.select("target"), "target", "left_semi")
    return models.LabelledModel.fit(models.account_pipeline(
        "forest", trees=trees, depth=depth, leaf=leaf, subsample=0.8, weight_col=weight), rows)


def select_account_model_of(led: Ledger, model_dir: str | None = None) -> DataFrame:
    """Compare the candidates, refit the best one the same way, and save it with the comparison table."""
    rows = _training_rows(led, min_n=0).withColumn(
        "target", models.level_target(led.tax, "label", "leaf")).where(F.col("target").isNotNull()).persist()
    train, val, test = (rows.where(F.col("split") == s) for s in ("train", "validation", "test"))
    results = [models.metrics_of(models.with_prediction(_fit_candidate(c, train), val)) for c in CANDIDATES]
    best = max(range(len(results)), key=lambda i: (results[i]["accuracy"] or -1, -i))
    final = _fit_candidate(CANDIDATES[best], train.unionByName(val))
    tested = models.metrics_of(models.with_prediction(final, test))
    rows.unpersist()
    out = [(c, m["accuracy"], m["f1"], i == best, *((tested["accuracy"], tested["f1"]) if i == best else (None, None)))
           for i, (c, m) in enumerate(zip(CANDIDATES, results))]
    table = led.spark.createDataFrame(out, "candidate string, val_accuracy double, val_f1 double, chosen boolean, "
                                           "test_accuracy double, test_f1 double")
    root = model_dir or model_root(led, "selected-model")
    final.save(root)
    table.coalesce(1).write.mode("overwrite").parquet(f"{root}/comparison")
    return table


def select_account_model(spark: SparkSession, path: str) -> DataFrame:
    """Compare candidate account models on one validation split, refit the best, report test metrics."""
    return select_account_model_of(Ledger.of(spark, path))


#: Vector inputs of the account pipeline and the columns they are made from.
VECTOR_SOURCES = {"keyword_vec": "keyword_hits", "nature_vec": "nature", "name_words": "norm_name"}


def _feature_name(assembled: str) -> tuple[str, str]:
    """Feature name (``column=value`` for a part of a vector) and source column."""
    for vector, column in VECTOR_SOURCES.items():
        if assembled.startswith(f"{vector}_"):
            return f"{column}={assembled.removeprefix(f'{vector}_')}", column
    return (assembled.removeprefix("_"),) * 2


def feature_importance_of(lm: models.LabelledModel, sample: DataFrame) -> DataFrame:
    """Named feature importances of a fitted account pipeline, with family and cumulative share."""
    spark = sample.sparkSession
    model = lm.model
    clf = model.stages[-1]
    feat = model.transform(sample.limit(1)).schema["features"]
    attrs = feat.metadata.get("ml_attr", {}).get("attrs", {})
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a["name"]
    if hasattr(clf, "featureImportances"):
        imp = clf.featureImportances.toArray().tolist()
    else:
        import numpy as np

        coef = np.abs(clf.coefficientMatrix.toArray()).mean(axis=0)
        imp = (coef / coef.sum()).tolist() if coef.sum() > 0 else coef.tolist()
    rows = []
    for i, v in enumerate(imp):
        rows.append((*_feature_name(names.get(i, f"f{i}")), float(v)))
    df = spark.createDataFrame(rows, "feature string, family string, importance double")
    from ledgerlens.functions.ranking import top_k_ranked
    from pyspark.sql.window import Window

    n = len(rows)
    ranked = top_k_ranked(df, [F.col("importance").desc(), F.col("feature").asc()], max(n, 1))
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    p90 = df.select(F.percentile("importance", 0.9)).scalar()
    return ranked.select(
        "rank", "feature", "family", "importance", F.sum("importance").over(w).alias("cumulative"),
        (F.col("importance") < 0.01).alias("low"), (F.col("importance") >= p90).alias("high"),
    )


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """Named importance of each feature of the selected account model."""
    led = Ledger.of(spark, path)
    root = model_root(led, "selected-model")
    if not models.LabelledModel.saved(spark, root):
        select_account_model_of(led, root)
    model = models.LabelledModel.load(root)
    sample = models.prepare_account_rows(_features(led), led.classes).withColumn("target", F.lit("x"))
    return feature_importance_of(model, sample)


# ---- risk models -------------------------------------------------------------------

def _risk_split(led: Ledger) -> DataFrame:
    rows = models.risk_rows(panel_of(led))
    s = learning.split_dataset(rows, (0.70, 0.30), stratify=True, label="label", keys=["company_id", "year"],
                               names=("train", "test"))
    counts = s.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    w = counts.select("label", (total / (2 * F.col("n"))).alias("weight"))
    return s.join(F.broadcast(w), "label", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))


def fit_risk_model_of(led: Ledger, kind: str) -> DataFrame:
    s = _risk_split(led).persist()
    train = s.where(F.col("split") == "train")
    if kind == "boosting":
        pos = train.where(F.col("label") == 1).count()
        neg = train.where(F.col("label") == 0).count()
        train = train.withColumn("weight", F.when(F.col("label") == 1, float(neg) / max(pos, 1)).otherwise(1.0))
    model = models.risk_pipeline(kind).fit(train)
    test = s.where(F.col("split") == "test")
    out = model.transform(test)
    prob = vector_to_array("probability")[1]
    return out.select("company_id", "year", F.col("label").cast("int").alias("label"), prob.alias("probability"),
                      (prob >= 0.5).cast("int").alias("prediction"))


def fit_risk_forest(spark: SparkSession, path: str) -> DataFrame:
    """High-risk classifier (balanced random forest); predictions on the held-out 30%."""
    return fit_risk_model_of(Ledger.of(spark, path), "forest")


def fit_risk_boosting(spark: SparkSession, path: str) -> DataFrame:
    """Boosted-tree high-risk classifier on the same rows and split."""
    return fit_risk_model_of(Ledger.of(spark, path), "boosting")
