"""Numbers for the values of categorical features, learnt once and used again for later rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def feature_values(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """One row for each row and feature: ``feature, value`` beside the columns ``keep``."""
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features))
    return rows.select(*keep, F.inline(pairs))


def learn_value_map(values: DataFrame) -> DataFrame:
    """``feature, value, index``: each feature's values from 0, the most frequent first, ties by value."""
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("feature").orderBy(F.col("n").desc(), "value")
    return counts.select("feature", "value", (F.row_number().over(order) - 1).alias("index"))


def number_values(values: DataFrame, value_map: DataFrame) -> DataFrame:
    """Add ``index`` from a learnt map; values that it lacks share the number after its last."""
    unseen = value_map.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("_unseen"))
    return (values.join(value_map, ["feature", "value"], "left").join(unseen, "feature", "left")
            .withColumn("index", F.coalesce("index", "_unseen", F.lit(0))).drop("_unseen"))
