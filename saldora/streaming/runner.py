"""Write micro-batches to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldora.sources.warehouse import StagedChange, Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    stage_batch: Callable[[DataFrame], Sequence[StagedChange]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the changes from ``stage_batch`` together with each batch ID.

    Spark may replay the last batch after a restart; the ID shows whether it was already published.
    If ``every`` gives a trigger interval, such as "1 minute", the query keeps running. Otherwise it
    processes all available data and stops.
    """
    progress_key = f"stream {name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_published_id = warehouse.progress(progress_key)
        if last_published_id is None or batch_id > last_published_id:
            warehouse.publish(*stage_batch(batch), progress={progress_key: batch_id})
        elif batch_id == last_published_id:
            # A stateful query commits its state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{progress_key} is at batch {last_published_id}, but its checkpoint is at {batch_id}"
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.root.url(f"streams/{name}"))
