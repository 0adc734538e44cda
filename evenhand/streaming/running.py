"""Run streaming queries over all available data, checkpointing so that the next run can resume.

Rows and their duplicates can arrive arbitrarily late, so no watermark could safely evict entries
from a state store. State is persisted in tables instead, which keeps it off the executors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from evenhand.operators.key_ranges import build_key_range_filter
from evenhand.runtime import run_concurrently, materialize
from evenhand.sources.outputs import Merge, Outputs


def append_to_table(stream: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Append each row exactly once using Spark's file sink, and return the full table."""
    path = (outputs.folder / name).path
    _run_available_now(
        stream.writeStream.format("parquet").option("path", path), outputs, name
    )
    return outputs.spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with each micro-batch and its ID; a restart may replay the last batch."""
    _run_available_now(stream.writeStream.foreachBatch(handler), outputs, name)


def upsert_first_arrivals(
    stream: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Merge,
    outputs: Outputs,
    name: str,
) -> DataFrame:
    """Deduplicate the stream by ``key``, aggregate the new rows and upsert the results.

    Rows that share a key must be exact duplicates. Duplicates within a micro-batch are dropped
    before the shuffle. Previously seen keys are stored sorted, and only the key ranges that
    overlap the batch are read.
    """
    table = outputs.batch_table(name, aggregate(stream).schema, merge)
    seen_keys = outputs.batch_table(
        f"{name}_keys", stream.select(key).schema, lambda df: df, key
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = batch_df.distinct()
        if batch_id > 0:
            previous_keys = seen_keys.unmerged(before=batch_id).filter(
                build_key_range_filter(batch_df, key)
            )
            new_rows = new_rows.join(previous_keys, key, "left_anti")
        new_rows = materialize(new_rows)
        run_concurrently(
            outputs.spark,
            lambda: table.add(batch_id, aggregate(new_rows)),
            lambda: seen_keys.add(batch_id, new_rows.select(key)),
        )

    for_each_batch(stream, outputs, name, upsert_batch)
    return table.read()


def _run_available_now(writer: DataStreamWriter, outputs: Outputs, name: str) -> None:
    writer.option("checkpointLocation", (outputs.folder / f"{name}_progress").path)
    writer.trigger(availableNow=True).start().awaitTermination()
