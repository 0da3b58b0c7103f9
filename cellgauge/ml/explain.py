"""Feature attribution for daily anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from cellgauge.functions.dates import TEST, TRAIN
from cellgauge.ml.isolation_forest import AnomalyModel
from cellgauge.operators.features import filter_by_split

# Values that match when rounded to this many decimal places are treated as equal.
VALUE_PLACES = 9


def explain_scores(model: AnomalyModel, daily_df: DataFrame) -> DataFrame:
    """Return the percentile rank and score contribution of each feature per national test day.

    ``train_share`` is the fraction of training days with a value at or below this one.
    ``score_gain`` is how much the day's score would rise if only this feature were replaced by its
    training median. ``cause_rank`` ranks a day's features by descending gain, breaking ties by the
    model's feature order.
    """
    exploded_features = posexplode(array(*model.features)).alias(
        "position", "feature_value"
    )
    is_train = col("split") == TRAIN
    feature_window = Window.partitionBy("position")
    cumulative_window = feature_window.orderBy(F.round("feature_value", VALUE_PLACES))
    median = F.median(when(is_train, col("feature_value"))).over(feature_window)
    ecdf = try_divide(
        count_if(is_train).over(cumulative_window),
        count_if(is_train).over(feature_window),
    )
    exploded_df = model.transform(model.scorable(daily_df)).select(
        "*", exploded_features
    )
    stats_df = exploded_df.withColumns({"train_median": median, "train_share": ecdf})
    overrides = {
        name: when(col("position") == position, col("train_median")).otherwise(
            col(name)
        )
        for position, name in enumerate(model.features)
    }
    actual = struct("anomaly_score", "is_anomaly")
    rescored_df = model.transform(
        filter_by_split(stats_df, TEST).withColumns({**overrides, "actual": actual})
    )
    gain = col("anomaly_score") - col("actual.anomaly_score")
    rank_window = Window.partitionBy("measure_date").orderBy(
        desc("score_gain"), "position"
    )
    return rescored_df.withColumn("score_gain", gain).select(
        "measure_date",
        get(lit(list(model.features)), "position").alias("feature"),
        "feature_value",
        "train_median",
        "train_share",
        "actual.*",
        "score_gain",
        row_number().over(rank_window).alias("cause_rank"),
    )
