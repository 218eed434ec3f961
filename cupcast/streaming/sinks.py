"""Idempotent micro-batch writes that are safe to retry after a failure."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cupcast.session import run_concurrently
from cupcast.sources.batch_tables import BatchTable

QUERY_ID_PROPERTY = "sql.streaming.queryId"


def for_each_batch(
    stream: DataFrame, store: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `store` with each micro-batch and a batch name that is stable across retries.

    The name includes the query ID because batch IDs restart at 0 with a new checkpoint, and those
    batches would otherwise be mistaken for retries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        store(batch_df, f"{batch_id:08d}-{query_id}")

    return stream.writeStream.foreachBatch(process_batch)


def append_once(appends: Mapping[BatchTable, DataFrame], batch_name: str) -> None:
    """Append a micro-batch to several tables, skipping any that have already committed it."""
    spark = next(iter(appends.values())).sparkSession
    run_concurrently(
        spark, lambda table: table.append(appends[table], batch_name), appends
    )
