"""Streaming sinks that resume after a restart without losing or duplicating rows.

The checkpoint is stored inside the output folder, so the two are always reset together. With an `interval`
such as "1 minute", a query keeps running; without one, it stops after processing all available data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from embergrid.plans.incremental import IncrementalTable


def start_incremental_sink(
    table: IncrementalTable, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to `table`, using the batch ID as the load ID so that replays are idempotent."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = _checkpointed_writer(stream, table.stored.path).trigger(**trigger)
    return writer.outputMode("update").foreachBatch(table.apply).start()


def start_append_sink(
    path: str, stream: DataFrame, partition_col: str, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to a Parquet table. The sink's metadata log hides uncommitted files from readers."""
    writer = _checkpointed_writer(stream, path).trigger(
        processingTime=interval or "0 seconds"
    )
    query = writer.start(path, "parquet", partitionBy=partition_col)
    if interval is None:
        # With a Python data source, the `availableNow` trigger would run only a single batch.
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def _checkpointed_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
