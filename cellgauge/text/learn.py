"""Train an area type classifier on manually labelled profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, when

from cellgauge.functions.dates import TRAIN, train_test_label
from cellgauge.functions.text import concat_text, search_terms
from cellgauge.session import checkpointed, repartition_by_key
from cellgauge.text.labels import AREA_TYPES, Label

# Labels created before this date are used for training; the rest are held out for evaluation.
LABEL_CUTOFF = date(2025, 7, 1)
UNLABELLED = "unlabelled"

# Terms are hashed into this many features, so model size is independent of vocabulary size.
NUM_FEATURES = 2**15


def with_label_split(
    profiles: DataFrame,
    labels: Sequence[Label] = AREA_TYPES,
    cutoff: date = LABEL_CUTOFF,
) -> DataFrame:
    """Add ``given_type`` (the manual label, or null if unrecognized) and the dataset ``split``."""
    is_known_label = col("area_type").isin([label.name for label in labels])
    return profiles.withColumns(
        {
            "given_type": when(is_known_label, col("area_type")),
            "split": when(
                is_known_label, train_test_label(cutoff, "created_at")
            ).otherwise(UNLABELLED),
        }
    )


def predict_types(
    profiles: DataFrame, labels: Sequence[Label] = AREA_TYPES
) -> DataFrame:
    """Fit naive Bayes on the training split's names and descriptions, and add ``predicted_type``.

    Naive Bayes trains in a single pass and is robust to label noise. The complement variant
    (Rennie et al., ICML 2003) avoids bias towards majority classes. If there is no training data,
    every area gets the last label.
    """
    terms = search_terms(concat_text("area_name", "area_description"))
    df = checkpointed(repartition_by_key(profiles, "area_id"))
    is_train = col("split") == TRAIN
    classes = sorted(
        row[0] for row in df.where(is_train).select("given_type").distinct().collect()
    )
    if len(classes) < 2:
        return df.withColumn(
            "predicted_type", lit(classes[0] if classes else labels[-1].name)
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
    )
    features_df = hashing_tf.transform(df.withColumn("terms", terms))
    label_index = array_position(lit(classes), col("given_type")) - 1
    train_df = features_df.where(is_train).withColumn("label", label_index)
    model = NaiveBayes(modelType="complement", smoothing=0.1).fit(train_df)
    predicted_type = lit(classes)[col("prediction").cast("int")].alias("predicted_type")
    return model.transform(features_df).select(*profiles.columns, predicted_type)
