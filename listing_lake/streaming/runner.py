"""Helpers for writing streams to versioned tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from listing_lake.sources.files import join
from listing_lake.sources.stored_table import VersionedTable

BatchHandler = Callable[[DataFrame, int], None]


def run_available_now(
    stream_df: DataFrame, root: str, handler: BatchHandler, output_mode: str = "append"
) -> None:
    """Call ``handler`` with each currently available micro-batch and its batch ID.

    After an interruption, the last batch is replayed with the same ID and the same rows.
    """
    (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, root: str, table: VersionedTable
) -> None:
    """Upsert the rows of a streaming aggregate that changed in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # This batch is already committed, but Spark's state only advances if the rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)

    run_available_now(aggregate_df, root, upsert_batch, "update")


def reduce_and_merge_batches(
    stream_df: DataFrame,
    root: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    merge_fn: BatchHandler,
) -> None:
    """Reduce each micro-batch to a change set, materialize it, and pass it to ``merge_fn``.

    Use this when late data can revise results in ways a streaming aggregate can't express.
    Materializing computes the batch only once, however often ``merge_fn`` reads the changes, and
    gives the query planner their size.
    """
    spark = stream_df.sparkSession
    staging_path = join(root, "last_batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = reduce_fn(batch_df)
        changes_df.write.mode("overwrite").parquet(staging_path)
        merge_fn(spark.read.schema(changes_df.schema).parquet(staging_path), batch_id)

    run_available_now(stream_df, root, process_batch)
