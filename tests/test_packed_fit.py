"""Tests for training gradient-boosted trees on packed rows."""

from dataclasses import replace

import numpy as np
import pytest

from cellgauge.ml import boosting, packed_fit, packed_rows
from cellgauge.ml.area_traffic import fit_area_model
from cellgauge.ml.boosting import BoostSettings, fit_boosted
from cellgauge.operators.features import HISTORY_FEATURES
from cellgauge.operators.kpis import TRAFFIC

FEATURES = ["weekday", "season", "noise", "rain", "constant"]
SETTINGS = BoostSettings(trees=3, depth=4, learning_rate=0.1, feature_share=0.6)


@pytest.mark.parametrize(
    "size, settings",
    [
        (12_000, replace(SETTINGS, trees=12)),
        (
            900,
            replace(SETTINGS, trees=2, depth=9, bins=300, row_share=1, feature_share=1),
        ),
        (9, SETTINGS),
        (9, replace(SETTINGS, depth=0)),
        (2, replace(SETTINGS, row_share=0.2)),
    ],
)
def test_packed_fit_matches_mllib_trees(spark, monkeypatch, size, settings):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 6_000)
    monkeypatch.setattr(packed_rows, "_BLOCK_BYTES", 50_000)
    train_df = spark.range(size, numPartitions=2).selectExpr(
        "id % 7 AS weekday",
        "sin(id % 365 / 58) AS season",
        "randn(1) AS noise",
        "greatest(0, id % 11 - 7) AS rain",
        "1 AS constant",
        "500 + 200 * int(weekday > 4) + 40 * season - rain + 5 * randn(2) AS traffic",
    )
    [expected] = fit_boosted(train_df, FEATURES, "traffic", [settings])
    [model] = fit_boosted(train_df, FEATURES, "traffic", [settings], packed=True)
    assert model.trees.to_arrow() == expected.trees.to_arrow()
    assert model.importances == pytest.approx(expected.importances)


def test_area_fit_caches_all_rows_in_compact_blocks_and_unpersists_them(
    spark, monkeypatch
):
    calls = []

    def spy_histograms(blocks, *args):
        sizes = blocks.map(
            lambda block: (len(block.labels), sum(array.nbytes for array in block))
        )
        calls.append((blocks, np.array(sizes.collect())))
        assert sum(rdd.is_cached for rdd, _ in calls) <= 2
        return packed_rows.histograms(blocks, *args)

    monkeypatch.setattr(packed_fit, "histograms", spy_histograms)
    monkeypatch.setattr(packed_rows, "_BLOCK_BYTES", 23_000)
    columns = [
        f"rand({seed}) AS {name}"
        for seed, name in enumerate((*HISTORY_FEATURES, TRAFFIC))
    ]
    train_df = spark.range(20_500).selectExpr(columns)
    fit_area_model(train_df, HISTORY_FEATURES, replace(SETTINGS, trees=4, depth=1))
    assert len(calls) == 4
    for blocks, sizes in calls:
        assert list(sizes.sum(axis=0)) == [20_500, 23 * 20_500]
        assert list(sizes.max(axis=0)) == [1_000, 23_000] and not blocks.is_cached
