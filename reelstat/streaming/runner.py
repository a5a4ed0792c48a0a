"""Start streaming queries with their own checkpoint and a bounded or continuous trigger.

Each query keeps its checkpoint in a folder of its own, so restarting one query never
replays or skips another's offsets. ``available_now`` processes everything that has
arrived and stops, which suits scheduled catch-up runs and tests; without it the query
keeps running on the default micro-batch trigger until it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A started stream and the table that it fills. ``table()`` reads what is there by now;
    before the first batch that is a table without rows."""

    query: StreamingQuery
    table: Callable[[], DataFrame]


@dataclass(frozen=True)
class StreamSettings:
    checkpoint: str
    available_now: bool = True
    processing_time: str | None = None
    query_name: str | None = None


def _trigger(writer, settings: StreamSettings):
    if settings.available_now:
        return writer.trigger(availableNow=True)
    if settings.processing_time:
        return writer.trigger(processingTime=settings.processing_time)
    return writer


def start_stream(
    sdf: DataFrame,
    settings: StreamSettings,
    *,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    file_format: str | None = None,
    path: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start ``sdf`` into either a micro-batch function or a file sink.

    ``batch_fn(df, batch_id)`` must be idempotent per batch id: after a failure Spark runs
    the same batch again. A failure inside it fails the query (nothing is swallowed), so
    the batch is not committed and is retried on restart. The file sink is exactly-once
    through its own metadata log. A bounded query has ended when this returns; a continuous
    one runs on.
    """
    writer = sdf.writeStream.outputMode(output_mode).option("checkpointLocation", settings.checkpoint)
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    writer = _trigger(writer, settings)
    if batch_fn is not None:
        query = writer.foreachBatch(batch_fn).start()
    else:
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        query = writer.format(file_format or "parquet").start(path)
    if settings.available_now:
        query.awaitTermination()
    return query
