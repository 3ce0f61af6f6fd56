"""Exactly-once results from micro-batches, kept in a keyed store.

Each micro-batch is upserted into a bucketed store, which holds one row per key. Spark
replays a batch with the same rows after a failure, and a row written again replaces
itself, so nothing is counted twice; the checkpoint tells a restarted query where to
resume, so nothing is lost. A query that begins anew on an existing store, with another
checkpoint, replaces the keys that it meets and leaves all others. Readers take the store as it
is, so reading costs the same however many batches have come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cadence.sinks.stores import upsert_store


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> StreamingQuery:
    """Process everything available now through ``handle`` and stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def upsert_to_end(stream: DataFrame, target: str, checkpoint: str, keys: list[str], order_by: list[str] | None = None,
                  nullable: tuple[str, ...] = ()) -> StreamingQuery:
    """Upsert everything available now into the store ``target``; the later batch wins unless ``order_by`` decides."""
    def upsert(batch: DataFrame, _: int) -> None:
        upsert_store(batch.sparkSession, target, batch, keys, order_by or [], nullable=nullable)

    return run_to_end(stream, upsert, checkpoint)
