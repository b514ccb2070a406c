"""Start streaming queries that apply micro-batches to stored tables.

Downloads can arrive weeks late and none may be dropped, so a watermark could never evict state. State is
therefore kept in keyed tables on shared storage rather than on the executors. Spark replays an interrupted
micro-batch on restart, so every batch function is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seamwise.filesystem import join_path


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "5 minutes"). If unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.option(
        "checkpointLocation", join_path(folder, f"{name}_checkpoint")
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
