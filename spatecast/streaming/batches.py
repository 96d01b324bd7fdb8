"""Helpers for processing micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from spatecast.operators.merging import DAY_KEYS, deduplicate_days
from spatecast.runtime import materialize, short_lived_copies
from spatecast.sinks.output import Output
from spatecast.sinks.tables import StoredTable

FILES_PER_BATCH = 1000


def consume_stream(
    stream: DataFrame,
    output: Output,
    name: str,
    handler: Callable[[DataFrame, str], None],
) -> None:
    """Call ``handler(batch, label)`` for each micro-batch of data that has arrived since the checkpoint ``name``.

    After a failure, Spark replays the last batch with the same label, and a table skips any update that
    matches its current label. ``handler`` must therefore write the table that holds its state last.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_copies():
            handler(batch, f"batch{batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.folder}/checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_days_by_precedence(
    table: StoredTable, updates: DataFrame, label: str, *precedence: Column | str
) -> None:
    """Upsert daily rows, resolving conflicts with stored rows by ``precedence`` and summing their version counts."""
    if table.label is not None:
        updates = materialize(updates)
        updates = deduplicate_days(
            updates.unionByName(table.read(matching=updates.select(*DAY_KEYS))),
            *precedence,
        )
    table.upsert(updates, label)
