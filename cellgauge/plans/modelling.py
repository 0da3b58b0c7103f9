"""Shared context for model jobs: national training tables and the anomaly and traffic models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellgauge.ml.anomaly import ANOMALY_MODEL, fit_anomaly, train_anomaly
from cellgauge.ml.boosting import BoostedModel
from cellgauge.ml.isolation_forest import AnomalyModel
from cellgauge.ml.registry import FIRST_VERSION, ModelRegistry, ModelVersion
from cellgauge.ml.traffic import TRAFFIC_MODEL, fit_traffic, train_traffic
from cellgauge.operators.features import (
    HOLIDAY_FEATURE,
    split_complete_days,
    build_training_features,
    with_holidays,
)
from cellgauge.plans.inputs import Inputs
from cellgauge.session import checkpointed, output_path


def get_registry(spark: SparkSession, output_dir: str | None) -> ModelRegistry:
    """Return the model registry shared by jobs that use the same output directory."""
    return ModelRegistry(spark, output_path(spark, output_dir, "models"))


class ModellingContext:
    """Training tables and models for a single job.

    Training jobs register their models in ``output_dir``. Scoring jobs load models from there,
    first training any that are missing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.inputs = Inputs(spark, data_dir)
        self.registry = get_registry(spark, output_dir)
        self._keeps_models = output_dir is not None

    @cached_property
    def days(self) -> DataFrame:
        """National aggregates for complete days, checkpointed so reports are scanned only once."""
        return checkpointed(split_complete_days(self.inputs.days()))

    @cached_property
    def features(self) -> DataFrame:
        """Traffic model features derived from ``days``."""
        return checkpointed(build_training_features(self.days))

    def stored_anomaly(self, version: str = FIRST_VERSION) -> ModelVersion:
        """Load the anomaly model from the registry, training it first if it is missing."""
        if not self.registry.has(ANOMALY_MODEL):
            train_anomaly(self.days, self.registry)
        return self.registry.load(ANOMALY_MODEL, version)

    def stored_traffic(self, version: str = FIRST_VERSION) -> ModelVersion:
        """Load the traffic model from the registry, training it first if it is missing."""
        if not self.registry.has(TRAFFIC_MODEL):
            train_traffic(self.features, self.registry)
        return self.registry.load(TRAFFIC_MODEL, version)

    def anomaly_model(self) -> AnomalyModel:
        """Return the stored anomaly model, or fit an unsaved one if ``output_dir`` is unset."""
        return (
            self.stored_anomaly().model
            if self._keeps_models
            else fit_anomaly(self.days)
        )

    def traffic_model(self) -> BoostedModel:
        """Return the stored traffic model, or fit an unsaved one if ``output_dir`` is unset."""
        return (
            self.stored_traffic().model
            if self._keeps_models
            else fit_traffic(self.features)
        )

    def with_calendar_of(self, model: BoostedModel, df: DataFrame) -> DataFrame:
        """Add the holiday flag if the model uses it; other versions need no calendar table."""
        if HOLIDAY_FEATURE not in model.features:
            return df
        return with_holidays(df, self.inputs.special_days())
