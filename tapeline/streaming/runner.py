"""Helpers to configure, run and stop streaming jobs.

Each job in this package is a function that returns a `DataStreamWriter`; run it with `run_available_now` or
`run_until_stopped`. A job stores its checkpoint inside its output folder, so the two stay in sync.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.errors import UnsafeSetupError
from tapeline.scratch import short_lived_folder
from tapeline.sources.feeds import stream_feeds, stream_table
from tapeline.sources.filesystem import join_path, exists, has_data, make_folder, rename
from tapeline.sources.replay import NUM_DELIVERIES, restore_text_feed, split_into_ranges

FLUSH_INTERVAL = timedelta(seconds=5)
_POLL_SECONDS = 0.1
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a job that passes each batch to `process_batch`, which must be idempotent if the latest is retried."""
    spark = stream_df.sparkSession
    checkpoint_path = join_path(folder, "_checkpoint")
    if has_data(spark, folder) and not exists(spark, checkpoint_path):
        raise UnsafeSetupError(f"a new stream needs an empty output folder: {folder}")
    make_folder(spark, checkpoint_path)
    session_aqe_enabled = spark.conf.get(_AQE_ENABLED_KEY)

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution (AQE). `process_batch` runs an ordinary batch job,
        # which needs AQE to split skewed joins and to avoid writing one file per shuffle partition.
        conf = batch_df.sparkSession.conf
        stream_aqe_enabled = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, session_aqe_enabled)
        try:
            process_batch(batch_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe_enabled)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch_with_aqe)


def run_available_now(job: DataStreamWriter) -> None:
    """Process everything that has arrived since the job's last run, then stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def run_until_stopped(
    job: DataStreamWriter, stop_event: Event, interval: timedelta = FLUSH_INTERVAL
) -> None:
    """Trigger a batch every `interval` until `stop_event` is set, then process any remaining input."""
    query = job.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    ).start()
    try:
        _wait_until(query, until=stop_event.is_set)
        # Stopping in the middle of a batch is safe, but wastes its work and fills the log with stack traces.
        last_batch_id = _get_last_batch_id(query)
        _wait_until(
            query,
            until=lambda: not query.status["isTriggerActive"]
            or _get_last_batch_id(query) != last_batch_id,
        )
    finally:
        query.stop()
    run_available_now(job)


def _wait_until(query: StreamingQuery, until: Callable[[], bool]) -> None:
    """Block until the condition holds or the query terminates; raise if the query fails."""
    while not (query.awaitTermination(_POLL_SECONDS) or until()):
        pass


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None


def replay(
    df: DataFrame,
    order_col: str,
    build_job: Callable[[DataFrame], DataStreamWriter],
    parts: int = NUM_DELIVERIES,
) -> None:
    """Stream an archived table through a job in chunks ordered by `order_col`, restarting the job for each chunk."""
    spark = df.sparkSession
    with short_lived_folder(spark, "inbox") as input_path:
        for chunk_df in split_into_ranges(df, order_col, parts):
            chunk_df.write.parquet(input_path, mode="append")
            run_available_now(build_job(stream_table(spark, input_path, df.schema)))


def replay_as_text(
    messages: DataFrame,
    build_job: Callable[[DataFrame], DataStreamWriter],
    parts: int = NUM_DELIVERIES,
) -> None:
    """Like `replay`, but deliver single-line messages as a plain-text feed."""
    spark = messages.sparkSession
    with short_lived_folder(spark, "feed") as feed_path:
        for chunk_number, chunk_df in enumerate(
            split_into_ranges(messages, "message_seq", parts)
        ):
            restore_text_feed(chunk_df, join_path(feed_path, f"{chunk_number:06d}"))
            run_available_now(build_job(stream_feeds(spark, [feed_path], as_text=True)))


def replay_live(
    df: DataFrame,
    order_col: str,
    build_job: Callable[[DataFrame], DataStreamWriter],
    parts: int = NUM_DELIVERIES,
) -> Iterator[int]:
    """Like `replay`, but keep the job running. After each chunk, yield the number of chunks processed so far."""
    spark = df.sparkSession
    with short_lived_folder(spark, "replay") as folder:
        input_path = join_path(folder, "inbox")
        staging_path = join_path(folder, "staged")
        make_folder(spark, input_path)
        query = build_job(stream_table(spark, input_path, df.schema)).start()
        try:
            for chunk_number, chunk_df in enumerate(
                split_into_ranges(df, order_col, parts), start=1
            ):
                # Stage and rename, because a chunk's files must appear atomically.
                chunk_df.write.parquet(staging_path)
                rename(spark, staging_path, join_path(input_path, str(chunk_number)))
                # Wait twice: the first call can return on a trigger that listed the input just before the rename.
                query.processAllAvailable()
                query.processAllAvailable()
                yield chunk_number
        finally:
            query.stop()
