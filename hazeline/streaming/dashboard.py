"""Update the dashboard's documents incrementally as alerts are stored, instead of rescanning all alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.screening import has_coordinates
from hazeline.plans.serving.dashboard import (
    DIGEST_SCHEMA,
    digest,
    merge_digests,
    newest_first_order,
    statistics,
)
from hazeline.plans.serving.maps import MAX_ALERT_POINTS, export_alert_layer
from hazeline.schemas import ALERTS_SCHEMA
from hazeline.sources.documents import write_json_document
from hazeline.sources.tables import SnapshotTable
from hazeline.streaming.replay import stream_table
from hazeline.streaming.runtime import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    checkpoint_path,
    start_foreach_batch,
)
from hazeline.workspace import run_folder


def start_statistics(
    alerts: DataFrame,
    destination: str,
    document_path: str,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Merge each batch of new alerts into a small summary table, and rewrite the JSON document from it."""
    table = SnapshotTable(alerts.sparkSession, destination, DIGEST_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            table.replace(
                merge_digests(digest(batch.rows).unionByName(table.read())),
                batch=batch.name,
            )
        write_json_document(statistics(table.read()), document_path)

    return start_foreach_batch(
        alerts, checkpoint_path(destination, "statistics"), process_batch, trigger
    )


def start_alert_map(
    alerts: DataFrame,
    destination: str,
    document_path: str,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of the latest alerts with coordinates, and rewrite the map's GeoJSON document from it."""
    table = SnapshotTable(alerts.sparkSession, destination, ALERTS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            latest_alerts = (
                batch.rows.unionByName(table.read())
                .orderBy(*newest_first_order())
                .limit(MAX_ALERT_POINTS)
            )
            table.replace(latest_alerts, batch=batch.name)
        export_alert_layer(table.read(), document_path)

    return start_foreach_batch(
        alerts.filter(has_coordinates()),
        checkpoint_path(destination, "alert-map"),
        process_batch,
        trigger,
    )


def stream_dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's statistics, computed incrementally by a stream over the alerts table.

    An update processes only new alerts, so the document can be refreshed every few seconds regardless of table size.
    """
    folder = run_folder(spark, "statistics")
    alerts = stream_table(spark, data_dir, "alerts")
    start_statistics(
        alerts, f"{folder}/digest", f"{folder}/stats.json", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return statistics(SnapshotTable(spark, f"{folder}/digest", DIGEST_SCHEMA).read())
