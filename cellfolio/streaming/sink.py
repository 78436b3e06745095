"""A ``foreachBatch`` sink that applies each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellfolio.storage.files import Location
from cellfolio.storage.store import Store
from cellfolio.storage.workspace import cached

ApplyBatch = Callable[[Store, DataFrame], None]


def with_batch_cached(apply_batch: ApplyBatch) -> ApplyBatch:
    """Decorate a batch handler to cache its input, so multiple actions read the files only once."""

    def wrapper(store: Store, batch: DataFrame) -> None:
        with cached(batch):
            apply_batch(store, batch)

    return wrapper


def start_into_store(
    stream: DataFrame,
    store_path: str,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``apply_batch``.

    Writes are idempotent: the batch ID is committed together with its changes, so a batch that
    Spark replays after a failure leaves the store unchanged. The checkpoint is kept inside the
    store so the two cannot be mismatched. Small files are compacted as batches are processed.

    Args:
        every: a trigger interval such as ``"5 minutes"``. If omitted, the query processes all
            available data and stops.
    """
    spark = stream.sparkSession
    checkpoint = Location(spark, store_path) / "_checkpoint"
    if "batch_id" in Store(spark, store_path).notes and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.path} is gone, so new batches would look like old"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, store_path)
        if batch_id <= store.notes.get("batch_id", -1):
            # A replayed batch must still be executed so streaming aggregations rebuild their state.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(store, batch)
        store.tidy()
        store.commit(batch_id=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )
