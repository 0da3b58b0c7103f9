"""Enrich areas with a type and a description."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    map_from_arrays,
    trim,
)

from cellgauge.text import labels as types
from cellgauge.text.labels import AREA_TYPES, CLASSIFY_TASK, Label, closest_label
from cellgauge.text.models import Classifier, TextModel, classify, complete

# Prompt template for generating a description; takes the area name and region.
PROMPT = """以下の携帯電話通信エリアについて、通信需要の特性や課題を説明する文章（300文字程度）を日本語で1つ作成してください。
         エリア名: %s
         地方: %s
         説明文:"""

# "Unknown", for an area without a region.
UNKNOWN_REGION = "不明"

# Fallback description used when no text model is supplied; takes the area name, its region, and
# the typical demand and network issues for its type.
DEFAULT_DESCRIPTION_TEMPLATE = "「%s」（地方: %s）の通信需要の特性と課題。%s"
TYPICAL_DEMAND_BY_TYPE = {
    types.BUSINESS: (
        "オフィスと駅が集まるため、平日の通勤時間帯と昼休みに需要が集中し、休日は落ち着く。"
        "オンライン会議やクラウド同期が多く、上り速度と低遅延が求められる。"
        "高層ビルによる電波の遮蔽と干渉、地下での切断が課題で、屋内設備と小型セルの増設が有効である。"
    ),
    types.SHOPPING: (
        "商業施設と飲食店が集まるため、夕方から夜と週末に需要が集中する。"
        "動画視聴、SNS投稿、キャッシュレス決済が多く、接続の安定が求められる。"
        "催事やセールの人出による混雑と店内の電波の弱さが課題で、容量の増強と屋内対策が有効である。"
    ),
    types.RESIDENTIAL: (
        "住宅が中心のため、夜間と休日に需要が高まり、日中は在宅勤務の通信が続く。"
        "動画視聴やオンラインゲームが多く、下り速度が求められる。"
        "夜間の速度低下と屋内への電波の届きにくさが課題で、世帯数に合わせた容量の計画が有効である。"
    ),
    types.TOURIST: (
        "来訪者が多いため、連休や行楽期に需要が急増し、季節と天候による変動が大きい。"
        "写真の共有や地図の利用が多く、上り速度が求められる。"
        "繁忙期の混雑、塩害や強風、景観への配慮が課題で、移動基地局の臨時配備が有効である。"
    ),
    types.RURAL: (
        "人口が分散しているため需要は小さいが、広い範囲を覆う必要がある。"
        "音声通話や工場・農地のセンサー通信が多く、途切れない接続が求められる。"
        "山陰の圏外、基地局の間隔の広さ、災害時の停電が課題で、低い周波数帯と予備電源が有効である。"
    ),
}


def _region_or_unknown() -> Column:
    return coalesce("region_name", lit(UNKNOWN_REGION))


def build_description_prompt() -> Column:
    """Build the description prompt from an area's name and region, without normalizing them."""
    return format_string(PROMPT, "area_name", _region_or_unknown())


def get_distinct_prompts(areas: DataFrame) -> DataFrame:
    """Return each distinct prompt with its area row count and minimum area ID."""
    return areas.groupBy(build_description_prompt().alias("prompt")).agg(
        count("*").alias("area_count"), F.min("area_id").alias("first_area_id")
    )


def with_area_type(
    areas: DataFrame,
    labels: Sequence[Label] = AREA_TYPES,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Add ``area_type`` from the name alone, using a classifier or falling back to bigram overlap."""
    if classifier is None:
        return areas.withColumn("area_type", closest_label(col("area_name"), labels))
    return classify(areas, "area_name", classifier, labels, CLASSIFY_TASK, "area_type")


def with_description(
    areas: DataFrame, text_model: TextModel | None = None
) -> DataFrame:
    """Add ``area_description`` from the name and region, using a model or a fallback template."""
    if text_model is None:
        demand_by_type = map_from_arrays(
            lit(list(TYPICAL_DEMAND_BY_TYPE)),
            lit(list(TYPICAL_DEMAND_BY_TYPE.values())),
        )
        template_args = (
            trim("area_name"),
            trim(_region_or_unknown()),
            demand_by_type[closest_label(col("area_name"))],
        )
        return areas.withColumn(
            "area_description",
            format_string(DEFAULT_DESCRIPTION_TEMPLATE, *template_args),
        )
    prompts_df = areas.withColumn("prompt", build_description_prompt())
    return complete(prompts_df, "prompt", text_model, "area_description").drop("prompt")


def enrich(
    areas: DataFrame,
    labels: Sequence[Label] = AREA_TYPES,
    classifier: Classifier | None = None,
    text_model: TextModel | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Add a type, a description and a run-level ``created_at`` timestamp to every area row."""
    enriched = with_description(with_area_type(areas, labels, classifier), text_model)
    return enriched.withColumn(
        "created_at", lit(created_at or datetime.now(timezone.utc))
    )
