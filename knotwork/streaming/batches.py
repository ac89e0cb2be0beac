"""Read a landing folder as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from knotwork.runtime import snapshot, snapshot_scope
from knotwork.sources.schemas import SCHEMAS
from knotwork.sources.store import ChangeSet, Store


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Sink:
    """A stream's target store for results and checkpoints, with trigger and compaction settings.

    ``interval`` is a processing-time trigger such as ``"1 minute"``. If unset, the stream processes
    all available data and stops. Each batch adds one folder to a table; once a table has more than
    ``max_folders`` folders, the smallest are compacted.
    """

    store: Store
    interval: str | None = None
    max_folders: int = 32

    def writer(self, df: DataFrame, stream: str) -> DataStreamWriter:
        """Return a writer configured with the trigger and the checkpoint location for ``stream``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.store.root}/_checkpoints/{stream}"
        return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )

    def maintain(
        self,
        name: str,
        df: DataFrame,
        build_changes: Callable[[DataFrame], ChangeSet],
        *,
        stream: str | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits ``build_changes`` of each micro-batch to the dataset ``name``.

        The batch ID is committed with the changes, which makes writes idempotent. Spark replays a
        batch if the stream stopped before checkpointing it; an already committed ID is skipped.
        """
        store, stream = self.store, stream or name

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with snapshot_scope(store.spark):
                # Fully consume even a replayed batch, or Spark would not commit its state.
                snapshot_df = snapshot(batch_df, session=store.spark).frame
                if batch_id > store.last_batch(name, stream):
                    # Prune before committing so readers of the old version have one batch to finish.
                    store.prune(name)
                    store.compact(name, self.max_folders)
                    store.commit(
                        name, build_changes(snapshot_df), batch=(stream, batch_id)
                    )

        return (
            self.writer(df, stream).outputMode(mode).foreachBatch(process_batch).start()
        )
