"""Exactly-once streaming sink for the versioned store.

Each stream processes the available data in bounded micro-batches and then stops; rerun it to
pick up new data. No stream sets a watermark, because providers restate data that is months old and
late rows must still be counted. Stream state is kept in the store's tables, and each micro-batch
reads only the buckets or ID range it affects.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from epipanel.functions.dates import format_run_timestamp
from epipanel.sources.store import Draft, Store


def write_stream_to_store(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Apply each micro-batch to a draft with ``process_batch`` and commit it as one version.

    The batch ID is committed with the changes, so a batch that Spark replays after a restart
    is detected and skipped. The checkpoint name is committed too. If a later version drops the
    stream's progress, the stream starts from a new checkpoint and reprocesses all input.
    """
    next_version = store.begin()
    checkpoint_name = next_version.checkpoints.get(
        name, f"{name}-{next_version.draft_id}"
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        if draft.last_batches.get(name, -1) >= batch_id:
            # Force evaluation: Spark updates its state store only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(draft, batch_df)
        draft.checkpoints[name], draft.last_batches[name] = checkpoint_name, batch_id
        draft.commit(run_stamp=format_run_timestamp(dt.datetime.now(dt.UTC)))

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/streams/{checkpoint_name}"
    )
    query = (
        writer.trigger(availableNow=True)
        .outputMode(output_mode)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
