"""Runner for streaming queries that write their micro-batches to warehouse tables.

No stream sets a watermark, because a ward may correct a stay weeks later and late corrections must
not be dropped. State is therefore kept on disk in RocksDB, unless the session sets a state store.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.scratch import scratch_scope, staged
from wardcast.session import defaults
from wardcast.sources.inputs import read_stream
from wardcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    The stream stops after processing the available files, or keeps polling if ``poll_seconds`` is set.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None

    def trigger(self) -> dict:
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class Stream:
    """A named streaming query that writes its output and checkpoint to ``warehouse``.

    When restarted on the same warehouse, it resumes from the checkpoint.
    """

    name: str
    warehouse: Warehouse
    pace: TriggerConfig = AVAILABLE_NOW

    @property
    def private(self) -> Warehouse:
        """The warehouse that holds this stream's checkpoint and internal state tables."""
        return Warehouse(
            self.warehouse.spark, (self.warehouse.folder / "streams" / self.name).path
        )

    def read(self, data_dir: str, table: str) -> DataFrame:
        options = {"maxFilesPerTrigger": self.pace.files_per_batch}
        return read_stream(self.warehouse.spark, data_dir, table, options)

    def run(
        self,
        df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, str], object],
        spark_conf: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``process_batch(batch, batch_tag)`` on each micro-batch of ``df`` in ``output_mode``.

        A batch replayed after a restart has the same tag, so writes that use the tag are idempotent.
        """
        spark = self.warehouse.spark

        def stage_and_process(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Staging runs the stateful plan once, however often the batch is used, and moves the
            # rows out of the streaming session, where adaptive query execution is disabled.
            with scratch_scope(), staged(batch, spark) as staged_batch:
                process_batch(staged_batch, f"{query_id}.{batch_id}")
            log.info("Stream %s applied batch %d", self.name, batch_id)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(stage_and_process)
        writer = writer.trigger(**self.pace.trigger())
        with defaults(spark, {**_STATE_DEFAULTS, **(spark_conf or {})}):
            query = writer.start(
                checkpointLocation=(self.private.folder / "checkpoint").path
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
