"""Streaming ingestion of provider responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.plans.ingest import FeedLoad
from skyledger.streaming.job import StreamJob


class FeedStream(StreamJob):
    """Runs :class:`FeedLoad` per micro-batch, skipping stored messages that are resent or replayed after a crash."""

    def __init__(self, messages: DataFrame, output_dir: str) -> None:
        super().__init__(messages, output_dir)
        self.feed = FeedLoad(self.spark, output_dir)

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(
            lambda messages, _: self.feed.load(messages)
        )

    def read(self) -> DataFrame:
        return self.feed.outcome()
