"""Model registry that persists named, versioned models across Spark sessions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from cellgauge.ml.boosting import BoostedModel
from cellgauge.ml.isolation_forest import AnomalyModel
from cellgauge.ml.trees import OUTPUT_FIELD, TREE_SCHEMA, TreeModel, Trees
from cellgauge.sources.tables import create_empty_df
from cellgauge.sources.versions import Location, Versions

Metrics = Mapping[str, float | None]

FIRST_VERSION = "v1"

# Reserved version name that resolves to the model's default version.
DEFAULT_VERSION_ALIAS = "default"

_MODEL_CLASSES = {
    model_cls.kind: model_cls for model_cls in (AnomalyModel, BoostedModel)
}
_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_CATALOG_SCHEMA = """
    model_name string,
    default_version string,
    versions array<struct<
        version string, kind string, features array<string>, comment string,
        metrics map<string, double>
    >>
"""


class UnknownModel(LookupError):
    """Raised when a model or version is not in the registry."""


@dataclass(frozen=True)
class ModelVersion:
    """A model version and its metadata, loaded from the registry."""

    name: str
    version: str
    model: TreeModel
    comment: str
    metrics: Metrics

    def run(self, df: DataFrame) -> DataFrame:
        """Add the prediction as ``output_feature_0``, matching features by name."""
        return self.model.with_prediction(df, OUTPUT_FIELD)

    def register_sql(self, spark: SparkSession, udf_name: str | None = None) -> str:
        """Register this version as a SQL UDF in the session and return the UDF name.

        ``nq_traffic_v1(x1, ..., xn).output_feature_0`` takes the features in training order.
        """
        udf_name = udf_name or f"{self.name}_{self.version}"
        spark.udf.register(udf_name, self.model.sql_function())
        return udf_name

    def sql_call(self, spark: SparkSession) -> str:
        """Register the UDF and return a SQL expression that calls it on the feature columns."""
        return f"{self.register_sql(spark)}({', '.join(self.model.features)}).{OUTPUT_FIELD}"


class ModelRegistry:
    """Registry of the models stored under a root directory.

    Each version's trees are stored as a Parquet table. One metadata record per model lists its
    versions and the default. Every change publishes a complete new record, so readers never see a
    partially updated model or one without a default version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def register(
        self, name: str, version: str, model: TreeModel, comment: str, metrics: Metrics
    ) -> None:
        """Add a new model version. It becomes the default only if it is the first version."""
        if self.has(name, version):
            raise ValueError(f"{name} already has a version {version}")
        record = self._record(name)
        entries = [
            *record["versions"],
            self._store(name, version, model, comment, metrics),
        ]
        self._publish(record, entries, record["default_version"] or version)

    def replace(
        self, name: str, version: str, model: TreeModel, comment: str, metrics: Metrics
    ) -> None:
        """Replace all versions of a model with this one, creating the model if needed.

        A run with missing input trains no trees and must not overwrite a working model.
        """
        if not len(model.trees) and any(
            entry["trees"] for entry in self._record(name)["versions"]
        ):
            raise ValueError(
                f"{name} had too few rows to train on; the stored model is kept"
            )
        entry = self._store(name, version, model, comment, metrics)
        self._publish(self._record(name), [entry], version)

    def record_metrics(self, name: str, version: str, metrics: Metrics) -> None:
        """Add or update metrics for a stored version."""
        record = self._record(name)
        _get_version_entry(record, version)["metrics"].update(metrics)
        self._publish(record, record["versions"], record["default_version"])

    def retire(self, name: str) -> None:
        """Unregister a model. Its files are retained for jobs that are still using them."""
        self._publish(self._record(name), [], None)

    def set_default(self, name: str, version: str) -> None:
        """Set the version to use when none is specified."""
        record = self._record(name)
        self._publish(
            record, record["versions"], _get_version_entry(record, version)["version"]
        )

    def has(self, name: str, version: str | None = None) -> bool:
        """Return whether the model has the given version, or any version if none is specified."""
        return any(
            version in (None, entry["version"])
            for entry in self._record(name)["versions"]
        )

    def load(self, name: str, version: str | None = None) -> ModelVersion:
        """Load the given model version, or the default if none is specified."""
        entry = _get_version_entry(self._record(name), version or DEFAULT_VERSION_ALIAS)
        path = self._versions(name).path(entry["folder"])
        trees = Trees.from_arrow(
            self.spark.read.schema(TREE_SCHEMA).parquet(path).toArrow()
        )
        state = {
            field: tuple(value) if isinstance(value, list) else value
            for field, value in entry["state"].items()
        }
        model = _MODEL_CLASSES[entry["kind"]](tuple(entry["features"]), trees, **state)
        return ModelVersion(
            name, entry["version"], model, entry["comment"], entry["metrics"]
        )

    def catalog(self, name: str | None = None) -> DataFrame:
        """List each version's signature, comment and metrics, optionally for a single model."""
        names = [name] if name else Location(self.spark, self.root).names()
        files = [
            self._versions(name).current_file()
            for name in names
            if _NAME_PATTERN.fullmatch(name)
        ]
        if any(files):
            records_df = self.spark.read.schema(_CATALOG_SCHEMA).json(
                [file for file in files if file]
            )
        else:
            records_df = create_empty_df(
                self.spark, StructType.fromDDL(_CATALOG_SCHEMA)
            )
        return records_df.select(
            "model_name", "default_version", inline("versions")
        ).select(
            "model_name",
            "version",
            (col("version") == col("default_version")).alias("is_default"),
            "kind",
            "features",
            "comment",
            "metrics",
        )

    def _versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.root}/{_validate_name(name)}")

    def _record(self, name: str) -> dict[str, Any]:
        store = self._versions(name)
        if store.current_file() is None:
            return {"model_name": name, "default_version": None, "versions": []}
        return store.current()

    def _publish(
        self, record: dict[str, Any], entries: list[dict], default_version: str | None
    ) -> None:
        updated_record = {
            **record,
            "default_version": default_version,
            "versions": entries,
        }
        self._versions(record["model_name"]).publish(updated_record)

    def _store(
        self, name: str, version: str, model: TreeModel, comment: str, metrics: Metrics
    ) -> dict[str, Any]:
        subclass_fields = [
            field.name for field in fields(model) if field not in fields(TreeModel)
        ]
        entry = {
            "version": _validate_name(version),
            "kind": model.kind,
            "trees": len(model.trees),
            "features": model.features,
            "comment": comment,
            "metrics": dict(metrics),
            "state": {field: getattr(model, field) for field in subclass_fields},
            "folder": Versions.new_folder(),
        }
        trees_df = self.spark.createDataFrame(model.trees.to_arrow(), TREE_SCHEMA)
        trees_df.coalesce(1).write.parquet(self._versions(name).path(entry["folder"]))
        return entry


def _validate_name(name: str) -> str:
    """Validate that a name is safe to use as both a directory name and a SQL function name."""
    if name == DEFAULT_VERSION_ALIAS:
        raise ValueError(f"{name!r} is reserved")
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name


def _get_version_entry(record: dict[str, Any], version: str) -> dict[str, Any]:
    resolved_version = (
        record["default_version"] if version == DEFAULT_VERSION_ALIAS else version
    )
    for entry in record["versions"]:
        if entry["version"] == resolved_version:
            return entry
    raise UnknownModel(f"{record['model_name']} has no version {version!r}")
