"""Base class for streaming jobs, providing a single root directory and exactly-once batch writes.

No job uses a watermark, because data can arrive arbitrarily late and no row may be dropped. State
therefore grows with the input, and is stored in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from inventally.session import bind_to_session, create_isolated_session
from inventally.sources.storage import join_path
from inventally.sources.versions import PendingVersion, VersionedTables

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``root``.

    All writes for a micro-batch are committed atomically, along with its batch ID. If Spark replays
    the batch after a restart, the ID identifies it as already committed and the writes are skipped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = VersionedTables(spark, root)
        self._checkpoint = join_path(root, "_checkpoint")

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from the job's input streams."""

    @abstractmethod
    def write(self, batch: DataFrame, pending: PendingVersion) -> None:
        """Apply one micro-batch of the plan's output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if omitted, until available data is processed.

        The number of state ``partitions`` is fixed on the first run and defaults to the session's setting. The query
        runs in an isolated session so that its configuration does not affect other jobs.
        """
        settings = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            bind_to_session(
                self.transform(*streams), create_isolated_session(self.spark, settings)
            )
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.current().notes.get("batch", -1) >= batch_id:
            # This batch is already written, but Spark must still execute it to commit the state store.
            batch.write.format("noop").mode("append").save()
            return
        with self.tables.update(batch=batch_id) as pending:
            self.write(batch, pending)
