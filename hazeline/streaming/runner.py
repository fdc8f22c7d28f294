"""Run streaming queries in micro-batches, resuming from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazeline.sources.tables import LandingZone
from hazeline.storage.scratch import scratch_scope
from hazeline.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRunner:
    """Runs checkpointed streaming queries from ``landing`` into ``warehouse``.

    By default, a query processes all available data and returns. Set ``every`` to a trigger
    interval, such as "5 minutes", to keep it running.
    """

    warehouse: Warehouse
    landing: LandingZone
    files_per_batch: int | None = None
    every: str | None = None

    def source(self, table_name: str) -> DataFrame:
        """Read a landing table as a streaming DataFrame."""
        return self.landing.stream(table_name, self.files_per_batch)

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame], None],
    ) -> None:
        """Call ``batch_handler`` for each micro-batch. It must tolerate replays after a restart."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                batch_handler(batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
