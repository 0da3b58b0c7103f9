"""Jobs that load a delivery of CSV files and merge it into stored history.

``delivery`` is either a directory of CSV files or a data directory whose ``stage_lines`` table
contains the raw CSV lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from cellgauge.operators.combine import stack
from cellgauge.operators.current import AREA_KEY, current_equipment, get_latest_per_key
from cellgauge.operators.history import merge_reports, start_history
from cellgauge.operators.merge import merge_into
from cellgauge.plans.inputs import Inputs
from cellgauge.session import new_folder, run_concurrently
from cellgauge.sources.delivery import CSV_FILE_PATTERN, open_delivery
from cellgauge.sources.loader import (
    LINEAGE_COLUMNS,
    LoadTarget,
    reconcile_load_counts,
    load_tables,
)
from cellgauge.sources.schemas import (
    AREA_MASTER,
    EQUIPMENT_STATUS,
    NETWORK_QUALITY,
    TableSpec,
)
from cellgauge.sources.tables import StoredTable, cast_decimals


def stage_manifest(
    spark: SparkSession,
    delivery: str,
    pattern: str = CSV_FILE_PATTERN,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """List the delivered files with their sizes and flag those selected for loading."""
    return open_delivery(spark, delivery).manifest(pattern, arrivals)


def load_area_master(
    spark: SparkSession, delivery: str, output_dir: str | None = None
) -> DataFrame:
    """Load the area files into their typed table, quarantining invalid lines."""
    return _read_loaded_rows(_load_table(spark, delivery, output_dir, AREA_MASTER))


def load_network_quality(
    spark: SparkSession, delivery: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily quality files into their typed table, quarantining invalid lines."""
    return _read_loaded_rows(_load_table(spark, delivery, output_dir, NETWORK_QUALITY))


def load_equipment_status(
    spark: SparkSession, delivery: str, output_dir: str | None = None
) -> DataFrame:
    """Load the equipment files into their typed table, quarantining invalid lines."""
    return _read_loaded_rows(_load_table(spark, delivery, output_dir, EQUIPMENT_STATUS))


def load_all_tables(
    spark: SparkSession,
    delivery: str,
    output_dir: str | None = None,
    pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Load all three tables and return counts of their files, lines, loaded rows and rejects.

    The first ten rows of each table are also written to a ``previews`` table in the same directory.
    """
    output_dir = output_dir or new_folder(spark, "load")
    files = open_delivery(spark, delivery)
    targets = load_tables(spark, files, output_dir, pattern)
    StoredTable(spark, f"{output_dir}/previews").replace(_build_previews(targets))
    return reconcile_load_counts(files, targets, pattern)


def load_previews(
    spark: SparkSession, delivery: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three tables and return the first ten rows of each as JSON for manual inspection."""
    return _build_previews(_load_all(spark, delivery, output_dir))


def load_rejects(
    spark: SparkSession, delivery: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three tables and return quarantined lines with their source location and reason."""
    return stack(target.rejects() for target in _load_all(spark, delivery, output_dir))


def merge_quality_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert restated and new reports into the history table, keeping one row per area and day.

    If ``output_dir`` has no history table yet, it is initialized from the reports in ``data_dir``.
    """
    output_dir = output_dir or new_folder(spark, "merge")
    history = StoredTable(spark, f"{output_dir}/quality_history")
    _, incoming = run_concurrently(
        spark,
        partial(start_history, history, Inputs(spark, data_dir).reports()),
        partial(
            _load_table,
            spark,
            delivery or data_dir,
            f"{output_dir}/incoming",
            NETWORK_QUALITY,
        ),
    )
    merged_df = merge_reports(history, incoming.rows())
    return cast_decimals(merged_df.select(*NETWORK_QUALITY.column_names, "action"))


def merge_equipment_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a snapshot into the current equipment table and report each area's previous status.

    Incoming rows older than the stored row are ignored.
    """
    output_dir = output_dir or new_folder(spark, "merge")
    equipment = StoredTable(spark, f"{output_dir}/current_equipment")
    _, incoming = run_concurrently(
        spark,
        partial(
            _create_if_missing,
            equipment,
            current_equipment(Inputs(spark, data_dir).snapshots()),
        ),
        partial(
            _load_table,
            spark,
            delivery or data_dir,
            f"{output_dir}/incoming",
            EQUIPMENT_STATUS,
        ),
    )
    latest_df = get_latest_per_key(
        incoming.rows(), AREA_KEY, ["snapshot_date", *LINEAGE_COLUMNS]
    )
    update_condition = col("incoming.snapshot_date") >= col("previous.snapshot_date")
    merged_df = merge_into(equipment, latest_df, AREA_KEY, update_condition)
    previous_status = col("previous.equipment_status").alias("previous_status")
    return cast_decimals(
        merged_df.select(*EQUIPMENT_STATUS.column_names, previous_status, "action")
    )


def _load_table(
    spark: SparkSession, delivery: str, output_dir: str | None, table: TableSpec
) -> LoadTarget:
    target = LoadTarget(spark, output_dir or new_folder(spark, "load"), table)
    return target.load(open_delivery(spark, delivery))


def _load_all(
    spark: SparkSession, delivery: str, output_dir: str | None
) -> list[LoadTarget]:
    output_dir = output_dir or new_folder(spark, "load")
    return load_tables(spark, open_delivery(spark, delivery), output_dir)


def _read_loaded_rows(target: LoadTarget) -> DataFrame:
    return cast_decimals(target.rows().select(target.spec.column_names))


def _build_previews(targets: list[LoadTarget]) -> DataFrame:
    return stack(
        target.preview().select(
            target.label,
            "file_path",
            "line_no",
            to_json(struct(*target.spec.column_names)).alias("row_json"),
        )
        for target in targets
    )


def _create_if_missing(table: StoredTable, rows: DataFrame) -> None:
    if not table.exists():
        table.replace(rows)
