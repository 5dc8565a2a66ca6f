"""Shared streaming utilities: the file source, checkpointing and exactly-once sinks.

Reports can arrive weeks or months late and must still be processed, so no job sets a watermark. A job's folder
holds its tables and Spark's checkpoint (in ``progress``). Restarting with the same folder resumes the job.
"""

import contextlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skymart.operators.joins import upsert
from skymart.sources.schemas import TABLES
from skymart.sources.versioned import VersionedTable

_UNLOAD_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, a folder or glob pattern, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run(writer: DataStreamWriter, path: str, interval: str | None) -> None:
    """Process all available data and stop, or keep running if given a trigger ``interval`` such as "5 minutes"."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.option("checkpointLocation", f"{path}/progress").trigger(
        **trigger
    ).start().awaitTermination()


def stream_to_table(
    stream_df: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
) -> DataFrame:
    """Pass each batch's new or updated rows to ``process_batch`` exactly once, and return the contents of ``table``.

    Spark may replay the last batch after a restart. ``process_batch`` must include ``batch_id`` in its commit
    notes so that already committed batches can be detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes().get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The table holds batch {last_batch_id}, but the saved progress is only at {batch_id}."
            )
        if batch_id > last_batch_id:
            process_batch(batch_df, batch_id)
        else:
            # Aggregation state only advances when the batch is evaluated, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()

    run(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once),
        path,
        interval,
    )
    return table.read()


def upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    table: VersionedTable,
    path: str,
    interval: str | None,
) -> DataFrame:
    """Upsert each batch's updated groups from a streaming aggregation into ``table``, and return its contents.

    Executors retain a stopped query's state stores and their threads for a while, and the next run loads its own
    copy. ``availableNow`` runs therefore unload state after each task, unless the session is configured otherwise.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df,
            lambda existing_df, updates_df: upsert(existing_df, updates_df, keys),
            batch_id=batch_id,
        )

    table.create_if_missing(aggregated_df.schema)
    conf = aggregated_df.sparkSession.conf
    with contextlib.ExitStack() as stack:
        if not interval and conf.get(_UNLOAD_SETTING, None) is None:
            conf.set(_UNLOAD_SETTING, "true")
            stack.callback(conf.unset, _UNLOAD_SETTING)
        return stream_to_table(aggregated_df, table, upsert_batch, path, interval)
