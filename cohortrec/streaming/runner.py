"""Running a stream until it has consumed every file that is there now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now in one or more micro-batches, then stop.

    Progress is kept in ``checkpoint``; the next call resumes after the last
    committed batch, so files already processed are not read again.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
