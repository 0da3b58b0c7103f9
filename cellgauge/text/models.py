"""Running a caller's language or embedding model over a column.

A model is any picklable callable that answers a list of texts with one reply each. It is called
inside tasks, so it should open its weights or its connection on first use.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, FloatType, StringType, StructType

from cellgauge.functions.text import strip
from cellgauge.operators.joins import join_dimension
from cellgauge.session import repartition_by_key, materialize_as_parquet
from cellgauge.text.labels import Label

logger = logging.getLogger(__name__)

# Takes texts, labels and a task; gives for each text the names of the labels that fit, best first.
Classifier = Callable[[list[str], Sequence[Label], str], Sequence[Sequence[str] | None]]
# Gives one completion for each prompt.
TextModel = Callable[[list[str]], Sequence[str | None]]
# Gives one vector for each text.
Embedder = Callable[[list[str]], Sequence[Sequence[float] | None]]


@dataclass(frozen=True)
class CallPolicy:
    """How many texts go into one call, and how a call that raises is tried again."""

    batch_size: int = 64
    attempts: int = 3
    first_wait_seconds: float = 1.0

    def call(self, model: Callable[[list[str]], Sequence], texts: list[str]) -> list:
        """Ask the model for all ``texts``, a batch at a time."""
        replies = []
        for start in range(0, len(texts), self.batch_size):
            batch = texts[start : start + self.batch_size]
            answered = list(self._insist(model, batch))
            if len(answered) != len(batch):
                raise ValueError(
                    f"The model gave {len(answered)} replies to {len(batch)} texts"
                )
            replies += answered
        return replies

    def _insist(
        self, model: Callable[[list[str]], Sequence], batch: list[str]
    ) -> Sequence:
        for failures in range(self.attempts - 1):
            try:
                return model(batch)
            except Exception:
                logger.warning(
                    "Model call %d failed; trying again", failures + 1, exc_info=True
                )
                time.sleep(self.first_wait_seconds * 2**failures)
        return model(batch)


DEFAULT_POLICY = CallPolicy()


def apply_model(
    rows: DataFrame,
    text: str,
    model: Callable[[list[str]], Sequence[Any]],
    reply: str,
    reply_type: DataType,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add the column ``reply``: the model's answer to the column ``text``, or null without a text.

    Calls are costly and need not be repeatable. So each distinct text is asked once, and the
    replies are written to the shared folder before they are joined back by the text's digest.
    """
    arrow_type = to_arrow_type(reply_type)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = policy.call(model, batch.column(0).to_pylist())
            yield batch.append_column(reply, pa.array(replies, arrow_type))

    texts = repartition_by_key(rows.select(text).dropna().distinct(), text)
    schema = StructType().add(text, StringType()).add(reply, reply_type)
    digest = unhex(sha2(text, 256)).alias("text_digest")
    replies = materialize_as_parquet(
        texts.mapInArrow(answer, schema).select(digest, reply), "model_replies"
    )
    return join_dimension(rows.select("*", digest), replies, "text_digest").select(
        *rows.columns, reply
    )


def classify(
    rows: DataFrame,
    text: str,
    classifier: Classifier,
    labels: Sequence[Label],
    task: str,
    label_as: str,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add the first label of the classifier's reply; null if it gives none or makes one up."""

    def model(texts: list[str]) -> Sequence:
        return classifier(texts, labels, task)

    first = get(label_as, 0)
    known = [label.name for label in labels]
    answered = apply_model(rows, text, model, label_as, ArrayType(StringType()), policy)
    return answered.withColumn(label_as, when(first.isin(known), first))


def complete(
    rows: DataFrame,
    prompt: str,
    model: TextModel,
    text_as: str,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add the model's completion of each prompt, without white space around it."""
    answered = apply_model(rows, prompt, model, text_as, StringType(), policy)
    return answered.withColumn(text_as, strip(col(text_as)))


def embed(
    rows: DataFrame, text: str, embedder: Embedder, policy: CallPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``embedding``, the model's vector for each whole text."""
    return apply_model(
        rows, text, embedder, "embedding", ArrayType(FloatType()), policy
    )
