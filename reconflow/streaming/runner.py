"""Run a streaming query over the data that has arrived since its last run.

Rows can arrive weeks late and none may be dropped, so these streams do not use watermarks.
Batch IDs are reused as commit IDs, so replaying a micro-batch after a crash is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reconflow.session import materialize


def process_available_batches(
    stream: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass each new micro-batch and its ID to ``process_batch``, checkpointing in ``state_dir``.

    Each batch is computed exactly once, even if ``process_batch`` reads it twice or skips it on a
    replay. Stateful operators rely on this to commit their state.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/progress")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(materialize(batch_df), batch_id)
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate to the task that
    holds its state. To reduce the shuffle, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
