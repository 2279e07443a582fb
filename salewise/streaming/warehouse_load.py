"""Continuous warehouse loading from the sale topic.

Each micro-batch is one warehouse load (``ParquetWarehouse.load_messages``) whose load
id is derived from the stream's and the batch's id. Members first seen in an earlier batch are found in the
committed tables; a retried batch finds its load committed (or overwrites its own
uncommitted partitions), so no message loads twice; the stream's checkpoint resumes
after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salewise.sources.warehouse import ParquetWarehouse
from salewise.streaming.control import with_trigger


def load_id_of(stream_id: str, batch_id: int) -> str:
    """Unique among all streams that load the warehouse, and the same when a batch is retried."""
    return f"stream-{stream_id}-{batch_id:012d}"


def start_warehouse_load(messages: DataFrame, store: ParquetWarehouse, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    store.create()

    def load(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps this id in the checkpoint, so it outlives restarts.
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.load_messages(batch, load_id_of(stream_id, batch_id))

    writer = (
        messages.writeStream.queryName("stream_warehouse_load")
        .option("checkpointLocation", checkpoint).foreachBatch(load)
    )
    return with_trigger(writer, trigger).start()
