"""Feed a stream into a keyed table, exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortloom.sources.keyed_table import KeyedTable


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    to_changes: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Upsert `to_changes(batch)` for every batch that is available now, and return the table.

    Each batch is labelled with its number, so one that is replayed after a stop is not applied twice.
    """

    def apply(batch: DataFrame, number: int) -> None:
        label = f"batch-{number}"
        if label in table.labels():
            # The stream's own state advances only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(to_changes(batch), label)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.folder}/_progress"
    )
    writer.foreachBatch(apply).trigger(availableNow=True).start().awaitTermination()
    return table.read()
