"""The end-to-end streaming pipeline as one job: feed responses, topic, alerts and dashboard exports."""

import uuid
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.alerting import AlertRule
from hazeline.functions.screening import Box
from hazeline.plans.serving.dashboard import export_statistics
from hazeline.plans.serving.maps import export_alert_layer
from hazeline.schemas import ALERT_FIELDS, ALERTS_SCHEMA
from hazeline.sources.catalog import load, load_scale
from hazeline.sources.feeds import ALL_SOURCES
from hazeline.sources.files import Location
from hazeline.sources.tables import batch_size_option, empty_table, stream_parquet
from hazeline.sources.topics import read_topic
from hazeline.streaming.alerts import start_live, read_alerts
from hazeline.streaming.dashboard import start_alert_map, start_statistics
from hazeline.streaming.publishing import start_publishing
from hazeline.streaming.replay import replay
from hazeline.streaming.runtime import Trigger, every
from hazeline.workspace import run_folder

STATISTICS = "stats.json"
ALERT_MAP = "alerts.geojson"

# Without a trigger interval, each of the four queries would use a full core listing input directories.
LOW_LATENCY_TRIGGER = every(timedelta(milliseconds=100))

_CURRENT_RUN_FILE = "_run"
_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamingPipeline:
    """A chain of running queries, each feeding the next, with the lifecycle methods of a ``StreamingQuery``."""

    stages: list[StreamingQuery]

    def processAllAvailable(self) -> None:
        """Block until every landed response is reflected in the dashboard exports."""
        for stage in self.stages:
            stage.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any stage terminates or fails, then stop the others."""
        try:
            while not any(
                stage.awaitTermination(_POLL_INTERVAL_SECONDS) for stage in self.stages
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all stages. Restarting the pipeline resumes each stage from its checkpoint."""
        for stage in self.stages:
            stage.stop()


def start_pipeline(
    responses: DataFrame,
    output_dir: str,
    rule: AlertRule = AlertRule(),
    sources: Iterable[str] = ALL_SOURCES,
    box: Box | None = None,
    new_run: bool = False,
    trigger: Trigger = LOW_LATENCY_TRIGGER,
) -> StreamingPipeline:
    """Publish a stream of responses, alert on the topic, and keep ``stats.json`` and ``alerts.geojson`` current.

    The topic and the alerts lie in a run of their own under the folder. The last run is resumed unless the start is
    ``fresh``. A reading bears the time of its fetch, so none counts as late however long it waited.
    """
    spark = responses.sparkSession
    root = Location(responses.sparkSession, output_dir)
    statistics_path = (root / STATISTICS).path
    alert_map_path = (root / ALERT_MAP).path
    if new_run or not (root / _CURRENT_RUN_FILE).exists():
        export_statistics(empty_table(spark, ALERTS_SCHEMA), statistics_path)
        export_alert_layer(empty_table(spark, ALERTS_SCHEMA), alert_map_path)
        (root / _CURRENT_RUN_FILE).write_text(f"run-{uuid.uuid4().hex}")
    run_dir = _current_run(root)
    topic = (run_dir / "topic").path
    alerts_path = (run_dir / "alerts").path
    (run_dir / "alerts").make_folder()

    alerts_stream = stream_parquet(
        spark, alerts_path, ALERTS_SCHEMA, **batch_size_option(spark)
    )
    with ExitStack() as on_failure:
        on_failure.callback((pipeline := StreamingPipeline([])).stop)
        pipeline.stages.append(
            start_publishing(
                responses, (run_dir / "outbox").path, topic, sources, box, trigger
            )
        )
        pipeline.stages.append(
            start_live(
                read_topic(spark, topic), alerts_path, rule, trigger, ignores_late=False
            )
        )
        pipeline.stages.append(
            start_statistics(
                alerts_stream, (run_dir / "digest").path, statistics_path, trigger
            )
        )
        pipeline.stages.append(
            start_alert_map(
                alerts_stream, (run_dir / "newest").path, alert_map_path, trigger
            )
        )
        on_failure.pop_all()
    return pipeline


def _current_run(root: Location) -> Location:
    return root / (root / _CURRENT_RUN_FILE).read_text()


def read_pipeline_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts of the current pipeline run in ``output_dir``."""
    return read_alerts(
        spark, (_current_run(Location(spark, output_dir)) / "alerts").path
    )


def realtime_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed responses through the full streaming pipeline in 12-hour batches and return its alerts.

    All stages are restarted halfway through, which does not affect the result.
    """
    output_dir = run_folder(spark, "lane")
    rule = AlertRule(scale=load_scale(spark, data_dir))
    responses = load(spark, data_dir, "feed_responses")
    replay(
        responses,
        "fetched_at",
        lambda stream: start_pipeline(stream, output_dir, rule),
        timedelta(hours=12),
    )
    return read_pipeline_alerts(spark, output_dir).select(*ALERT_FIELDS)
