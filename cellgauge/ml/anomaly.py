"""The model that flags unusual days, and reports on what it flags."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, try_divide, when

from cellgauge.functions.dates import TRAIN, in_trailing_days
from cellgauge.ml.isolation_forest import ANOMALOUS, AnomalyModel, IsolationForest
from cellgauge.ml.registry import FIRST_VERSION, ModelRegistry, ModelVersion
from cellgauge.operators.features import ANOMALY_FEATURES, filter_by_split
from cellgauge.operators.ranking import get_top_n
from cellgauge.session import checkpointed
from cellgauge.settings import RECENT_DAYS

logger = logging.getLogger(__name__)

ANOMALY_MODEL = "nq_anomaly"
AREA_ANOMALY_MODEL = "area_anomaly"
DEFAULT_FOREST = IsolationForest()

# "Anomalous" and "normal".
ANOMALOUS_LABEL, NORMAL_LABEL = "異常", "正常"

# What a report shows of a scored day.
DAY_SUMMARY_COLUMNS = (
    "measure_date",
    "call_drop_rate",
    "precipitation_mm",
    "wind_speed_kmh",
)

STRONG_WIND_KMH = 20
HEAVY_RAIN_MM = 10


def fit_anomaly(
    days: DataFrame, by: Sequence[str] = (), forest: IsolationForest = DEFAULT_FOREST
) -> AnomalyModel:
    """Fit a forest to the train rows of complete days."""
    return forest.fit(
        filter_by_split(days, TRAIN), ANOMALY_FEATURES, key=[*by, "measure_date"]
    )


def train_anomaly(
    days: DataFrame,
    registry: ModelRegistry,
    name: str = ANOMALY_MODEL,
    by: Sequence[str] = (),
    forest: IsolationForest = DEFAULT_FOREST,
) -> AnomalyModel:
    """Fit a forest to the train rows of complete days, and register it in place of any other."""
    model = fit_anomaly(days, by, forest)
    metrics = {
        "n_estimators": forest.trees,
        "contamination": forest.contamination,
        "train_anomaly_ratio": model.train_anomaly_ratio,
    }
    comment = "Isolation forest over daily call drops, speed, latency, packet loss, rain and wind"
    registry.replace(name, FIRST_VERSION, model, comment, metrics)
    return model


def score_split(model: AnomalyModel, days: DataFrame, split: str) -> DataFrame:
    """The features and the verdict of each train day or each test day."""
    own = filter_by_split(model.scorable(days), split)
    return model.transform(own.select("measure_date", *model.features))


def score_recent(model: AnomalyModel, days: DataFrame, as_of: date) -> DataFrame:
    """Score the recent days that have all features, newest first, and log how many are flagged."""
    scored = model.transform(
        model.scorable(days.where(in_trailing_days(as_of, RECENT_DAYS)))
    )
    report = checkpointed(
        scored.select(*DAY_SUMMARY_COLUMNS, "anomaly_score", "is_anomaly")
    )
    flagged = report.where("is_anomaly").count()
    logger.info("%d anomalous days in the %d days to %s", flagged, RECENT_DAYS, as_of)
    return report.orderBy(desc("measure_date"))


def label_in_sql(days: DataFrame, stored: ModelVersion) -> DataFrame:
    """Label days, newest first, by calling a stored forest the way an SQL user would.

    A day that lacks a feature stays, with a null prediction and the label for normal.
    """
    statement = f"""
        SELECT {", ".join(DAY_SUMMARY_COLUMNS)},
               {stored.sql_call(days.sparkSession)} AS prediction,
               if(prediction = {ANOMALOUS}, :anomalous, :normal) AS anomaly_label
        FROM {{days}}
        ORDER BY measure_date DESC
    """
    labels = {"anomalous": ANOMALOUS_LABEL, "normal": NORMAL_LABEL}
    return days.sparkSession.sql(statement, labels, days=days)


def get_top_anomalies(scored: DataFrame, count: int = 10) -> DataFrame:
    """The flagged days with the lowest scores; ties go to the earlier day."""
    flagged = scored.where("is_anomaly")
    ranked = get_top_n(
        flagged, ["anomaly_score", "measure_date"], count, "anomaly_rank"
    )
    return ranked.select("anomaly_rank", *DAY_SUMMARY_COLUMNS, "anomaly_score")


def summarize_call_drops(scored: DataFrame) -> DataFrame:
    """One row that counts the flagged days and sets their call-drop rate against the others'."""
    on_flagged = when(col("is_anomaly"), col("call_drop_rate"))
    on_others = when(~col("is_anomaly"), col("call_drop_rate"))
    return scored.agg(
        F.count("*").alias("test_days"),
        avg("call_drop_rate").alias("mean_call_drop"),
        *anomaly_aggregates(),
        avg(on_flagged).alias("anomaly_mean_call_drop"),
        F.max(on_flagged).alias("anomaly_max_call_drop"),
        avg(on_others).alias("normal_mean_call_drop"),
    )


def summarize_by_weather(
    scored: DataFrame, wind_kmh: float = STRONG_WIND_KMH, rain_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """How often days are flagged in strong wind, heavy rain, both or neither."""
    windy = col("wind_speed_kmh") > wind_kmh
    rainy = col("precipitation_mm") >= rain_mm
    pattern = (
        when(windy & rainy, "wind_and_rain").when(windy, "wind").when(rainy, "rain")
    )
    return scored.groupBy(pattern.otherwise("neither").alias("pattern")).agg(
        F.count("*").alias("day_count"),
        avg("call_drop_rate").alias("mean_call_drop"),
        *anomaly_aggregates(),
        avg("anomaly_score").alias("mean_score"),
    )


def anomaly_aggregates() -> list[Column]:
    """The aggregates ``anomaly_days`` and ``anomaly_rate`` of scored days."""
    flagged = count_if("is_anomaly")
    rate = try_divide(flagged, F.count("*"))
    return [flagged.alias("anomaly_days"), rate.alias("anomaly_rate")]
