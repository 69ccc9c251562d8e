"""Helpers for repartitioning streams and running checkpointed streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskframe.sources.keyed_table import KeyedTable


def repartition_stream(stream_df: DataFrame) -> DataFrame:
    """Repartition across all cores, since a micro-batch may be one file and JSON parsing is slow."""
    return stream_df.repartition(stream_df.sparkSession.sparkContext.defaultParallelism)


def run_stream(writer: DataStreamWriter, output_path: str, follow: bool) -> None:
    """Run the query until all available input is processed or, with ``follow``, until stopped.

    The checkpoint is stored next to ``output_path``, the sink directory.
    """
    writer = writer.option("checkpointLocation", f"{output_path}_progress")
    (writer if follow else writer.trigger(availableNow=True)).start().awaitTermination()


def upsert_stream(
    table: KeyedTable, aggregated_df: DataFrame, follow: bool
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return its contents."""

    def upsert_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if table.has_batch(epoch_id):
            # A replayed micro-batch is already written, but must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, epoch_id)

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.folder,
        follow,
    )
    return table.read()
