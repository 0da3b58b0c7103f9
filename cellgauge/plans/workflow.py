"""The post-load analytics workflow: enrich, aggregate weather, index, train, register and score."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cellgauge.functions.dates import TEST, TRAIN, in_trailing_days
from cellgauge.ml import anomaly, traffic
from cellgauge.ml.registry import FIRST_VERSION
from cellgauge.ml.trees import TreeModel
from cellgauge.operators import features
from cellgauge.operators.combine import stack
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.modelling import get_registry
from cellgauge.search.text_index import get_text_index
from cellgauge.session import new_folder, run_concurrently
from cellgauge.settings import LOOKBACK_DAYS, RECENT_DAYS, REPORTING_DATE
from cellgauge.sources.schemas import AREA_PROFILES
from cellgauge.sources.tables import StoredTable
from cellgauge.text.enrich import enrich

logger = logging.getLogger(__name__)

_TEXT_JOBS = ("enrich_areas", "build_search_index")
_DAILY_JOBS = ("daily_weather", "training_days")
_ANOMALY_JOBS = ("train_anomaly_model", "score_anomaly_holdout", "recent_anomalies")
_TRAFFIC_JOBS = ("traffic_features", "train_traffic_model", "recent_forecast")


class Workflow:
    """Ten jobs that each write one table under ``output_dir``, named after the job.

    Jobs share data only through persisted tables and models, each of which is replaced atomically,
    so the workflow can be interrupted at any point and restarted. Restarting with the same
    ``run_id`` skips completed jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        as_of: date = REPORTING_DATE,
        run_id: str | None = None,
    ):
        self._spark = spark
        self._inputs = Inputs(spark, data_dir)
        self._output_dir = output_dir
        self._as_of = as_of
        self._run = {"run_id": run_id or uuid.uuid4().hex, "as_of": as_of.isoformat()}
        self._registry = get_registry(spark, output_dir)
        self.jobs: dict[str, Callable[[], DataFrame]] = {
            "enrich_areas": self._enrich_areas,
            "daily_weather": self._inputs.weather,
            "build_search_index": self._build_search_index,
            "training_days": self._training_days,
            "train_anomaly_model": self._train_anomaly_model,
            "score_anomaly_holdout": self._score_anomaly_holdout,
            "traffic_features": self._traffic_features,
            "train_traffic_model": self._train_traffic_model,
            "recent_anomalies": self._recent_anomalies,
            "recent_forecast": self._recent_forecast,
        }

    def result(self, job_name: str) -> StoredTable:
        """Return a job's output table."""
        return StoredTable(self._spark, f"{self._output_dir}/{job_name}")

    def run(self, *job_names: str) -> None:
        """Run the given jobs sequentially, skipping those already completed in this run."""
        for job_name in job_names:
            if self.result(job_name).notes() != self._run:
                logger.info("Running %s", job_name)
                self.result(job_name).replace(self.jobs[job_name](), notes=self._run)

    def run_all(self) -> None:
        """Run all jobs, with the text branch and the two model branches running concurrently."""
        run_concurrently(self._spark, self._run_models, partial(self.run, *_TEXT_JOBS))

    def summary(self) -> DataFrame:
        """Return the row count and date range of each job's output."""
        return stack(
            self._summary_of(step, job_name)
            for step, job_name in enumerate(self.jobs, start=1)
        )

    def _run_models(self) -> None:
        self.run(*_DAILY_JOBS)
        branches = [
            partial(self.run, *job_names)
            for job_names in (_ANOMALY_JOBS, _TRAFFIC_JOBS)
        ]
        run_concurrently(self._spark, *branches)

    def _summary_of(self, step: int, job_name: str) -> DataFrame:
        df = self._read(job_name)
        date_columns = [
            name for name in ("measure_date", "weather_date") if name in df.columns
        ]
        row_date = coalesce(*date_columns, lit(None).cast("date"))
        return df.agg(
            lit(step).alias("step_no"),
            lit(job_name).alias("job_name"),
            count("*").alias("row_count"),
            F.min(row_date).alias("first_date"),
            F.max(row_date).alias("last_date"),
        )

    def _read(self, job_name: str) -> DataFrame:
        return self.result(job_name).read()

    def _model(self, name: str) -> TreeModel:
        return self._registry.load(name, FIRST_VERSION).model

    def _recent_days(self, days: int) -> DataFrame:
        reports = self._inputs.reports().where(in_trailing_days(self._as_of, days))
        return features.build_daily_table(reports, self._read("daily_weather"))

    def _enrich_areas(self) -> DataFrame:
        return enrich(self._inputs.areas())

    def _build_search_index(self) -> DataFrame:
        """Index the edited profiles, falling back to enriched areas if the carrier has none."""
        has_profiles = self._inputs.has(AREA_PROFILES)
        source = self._inputs.profiles() if has_profiles else self._read("enrich_areas")
        documents = (
            get_text_index(self._spark, self._output_dir).build(source).documents()
        )
        return documents.select("area_id", "revision_id", "term_count", "vector_norm")

    def _training_days(self) -> DataFrame:
        days = features.build_daily_table(
            self._inputs.reports(), self._read("daily_weather")
        )
        return features.split_complete_days(days)

    def _train_anomaly_model(self) -> DataFrame:
        days = self._read("training_days")
        return anomaly.score_split(
            anomaly.train_anomaly(days, self._registry), days, TRAIN
        )

    def _score_anomaly_holdout(self) -> DataFrame:
        model = self._model(anomaly.ANOMALY_MODEL)
        return anomaly.score_split(model, self._read("training_days"), TEST)

    def _traffic_features(self) -> DataFrame:
        return features.build_training_features(self._read("training_days"))

    def _train_traffic_model(self) -> DataFrame:
        traffic_features = self._read("traffic_features")
        model = traffic.train_traffic(traffic_features, self._registry)
        return traffic.build_forecast_report(
            model, features.filter_by_split(traffic_features, TEST)
        )

    def _recent_anomalies(self) -> DataFrame:
        model = self._model(anomaly.ANOMALY_MODEL)
        return anomaly.score_recent(model, self._recent_days(RECENT_DAYS), self._as_of)

    def _recent_forecast(self) -> DataFrame:
        latest_features = features.get_latest_complete_features(
            self._recent_days(LOOKBACK_DAYS), self._as_of
        )
        return traffic.build_rounded_report(
            self._model(traffic.TRAFFIC_MODEL), latest_features
        )


def run_all_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full post-load workflow, persist every result, and return a per-job summary."""
    output_dir = output_dir or new_folder(spark, "analytics")
    workflow = Workflow(spark, data_dir, output_dir, as_of, run_id)
    workflow.run_all()
    return workflow.summary()
