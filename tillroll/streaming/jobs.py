"""Run a streaming job until it has read all available input."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import state_folder
from tillroll.settings import ReportSettings


@dataclass(frozen=True)
class JobPaths:
    """Where one streaming job keeps its progress and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str, settings: ReportSettings) -> "JobPaths":
        """Paths keyed by the input and the settings, so that runs with others start afresh."""
        root = state_folder(spark, job, f"{source}\n{settings!r}")
        return cls(checkpoint=f"{root}/checkpoint", table=f"{root}/table")


def start(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    output_mode: str,
    batch_writer,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer and a checkpoint."""
    # One name per state folder: the same job may run for several data folders at once.
    digest = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:8]
    writer = (
        stream.writeStream.queryName(f"{name}_{digest}")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed all input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
