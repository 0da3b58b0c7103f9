"""Area type labels and a fallback classifier based only on their names and descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_union,
    element_at,
    lit,
    replace,
    size,
    when,
)

from cellgauge.functions.text import character_bigrams


class Label(NamedTuple):
    """A class label and the description a classifier uses to assign it."""

    name: str
    description: str


# The five area types with their descriptions: business, shopping, residential, tourist and rural.
AREA_TYPES = (
    Label("都心ビジネス", "オフィス街、駅前商業地区、高層ビル密集地、ビジネス中心地"),
    Label("商業・繁華街", "ショッピングモール、繁華街、娯楽施設集中地、歓楽街"),
    Label("住宅地", "マンション・戸建て住宅が中心の生活エリア、ベッドタウン"),
    Label(
        "観光・ウォーターフロント",
        "観光地、海辺、リゾート、歴史的エリア、臨海地区、湾岸",
    ),
    Label("郊外・地方", "工業地帯、農村部、山間地、人口密度が低いエリア、地方都市郊外"),
)
BUSINESS, SHOPPING, RESIDENTIAL, TOURIST, RURAL = (label.name for label in AREA_TYPES)

# Task instruction passed to a zero-shot classifier along with the labels.
CLASSIFY_TASK = "日本の携帯電話通信エリア名から最も適切なエリアタイプに分類してください"

# "Area". Treated as a stop word because it appears in nearly every name, regardless of type.
GENERIC_WORD = "エリア"


def closest_label(area_name: Column, labels: Sequence[Label] = AREA_TYPES) -> Column:
    """Return the label whose name and description share the most character bigrams with the input.

    Ties go to the earlier label, and a name with no overlap gets the last one. Matching is lexical,
    not semantic; this is the fallback when the caller supplies no model.
    """
    bigrams = character_bigrams(replace(area_name, lit(GENERIC_WORD), lit("")))
    overlap_counts = array(
        *[size(array_intersect(bigrams, _label_bigrams(label))) for label in labels]
    )
    max_overlap = array_max(overlap_counts)
    label_names = lit([label.name for label in labels])
    best_label = element_at(
        label_names, array_position(overlap_counts, max_overlap).cast("int")
    )
    return when(max_overlap > 0, best_label).otherwise(labels[-1].name)


def _label_bigrams(label: Label) -> Column:
    return array_union(*[character_bigrams(lit(text)) for text in label])
