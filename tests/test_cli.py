"""Test the command-line interface."""

from datetime import date

import pytest

from cellgauge.cli import build_parser, jobs, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_parses_typed_options_and_saves_results(spark, tiny_data, tmp_path):
    main(
        [
            "recent_features",
            tiny_data,
            "--as-of",
            "2025-06-30",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    dates = [
        row.measure_date for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ]
    assert (min(dates), max(dates)) == (date(2025, 5, 31), date(2025, 6, 30))


def test_metrics_can_be_requested_in_japanese(spark, tiny_data, capsys):
    main(
        [
            "query_metrics",
            tiny_data,
            "総通信量",
            "平均気温",
            "--by",
            "年",
            "--where",
            "年=2023",
        ]
    )
    header, row = [line for line in capsys.readouterr().out.splitlines() if "|" in line]
    assert "period_avg_temperature" in header and " 2023|" in row


def test_unknown_metric_is_reported_without_traceback(spark, tiny_data, capsys):
    with pytest.raises(SystemExit):
        main(["query_metrics", tiny_data, "speed"])
    assert "no metric called 'speed'" in capsys.readouterr().err
