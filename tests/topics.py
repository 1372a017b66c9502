"""Test helpers for running streaming jobs one micro-batch at a time."""

from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.topics import read_topic
from hazeline.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.rows import write_table


def delete_last_commit(destination: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash before commit, so the batch is retried on restart."""
    last_commit = max(
        Path(destination).glob("_progress/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()


class StreamJobHarness:
    """Run a streaming job against a dedicated topic, restarting the query for every batch."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        start: Callable[..., StreamingQuery],
        **settings,
    ):
        self.spark = spark
        self.topic = base_dir / "topic.parquet"
        self.destination = str(base_dir / "destination")
        self._start = start
        self._settings = settings
        self._sent = 0

    def deliver(self, messages: Iterable[dict]) -> StreamingQuery:
        """Append messages to the topic, assigning sequential offsets where missing, and run the job."""
        rows = [
            {"msg_offset": offset, **row}
            for offset, row in enumerate(messages, self._sent + 1)
        ]
        write_table(self.topic / f"from-{self._sent}.parquet", "reading_messages", rows)
        self._sent += len(rows)
        return self.run()

    def run(self) -> StreamingQuery:
        """Run the job until all available messages are processed."""
        stream_df = read_topic(self.spark, str(self.topic))
        query = self._start(
            stream_df, self.destination, trigger=AVAILABLE_NOW_TRIGGER, **self._settings
        )
        query.awaitTermination()
        return query
