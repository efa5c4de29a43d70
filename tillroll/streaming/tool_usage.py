"""Hourly tool usage, kept up to date from a stream of hook events.

Each micro-batch drops events that were delivered before, counts the rest and
saves these counts under its own number. The usage of an hour is the sum over
all batches, so a late event corrects an hour that was already reported. A
batch that is repeated after a failure replaces what it saved the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.tools import usage_counts
from tillroll.sources.tables import TableStore, work_folder
from tillroll.streaming.state import state_on_disk

COUNTS = ["calls", "finished_calls", "blocked_commands"]
USAGE_SCHEMA = "hour timestamp, tool string, calls bigint, finished_calls bigint, blocked_commands bigint"
_READ = ["event_id", "hook_event_name", "tool_name", "tool_input", "event_time"]


def start_tool_usage(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the events in Parquet files under ``source`` into ``out_dir``, going on where the last run stopped.

    ``available_now`` takes what is there and stops; otherwise the query keeps
    running on new files. The ids of all events seen are kept in the
    checkpoint, because a copy may come at any time; tool results aren't read.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def save(events: DataFrame, batch: int) -> None:
        usage_counts(events).write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch}")

    writer = (reader.parquet(source).select(*_READ).dropDuplicates(["event_id"]).writeStream
              .foreachBatch(save).option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def tool_usage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The usage of every hour and tool from all batches saved so far."""
    saved = spark.read.schema(USAGE_SCHEMA).parquet(f"{out_dir}/counts")
    return saved.groupBy("hour", "tool").agg(*[F.sum(c).alias(c) for c in COUNTS])


def run_tool_usage(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Count all events now present under ``source`` and return the usage so far."""
    start_tool_usage(spark, source, out_dir).awaitTermination()
    return tool_usage(spark, out_dir)


def stream_tool_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the ``tool_events`` table of ``data_dir`` as a stream.

    With the same ``out_dir`` a later run adds only new files; without one it starts anew in its own folder.
    """
    return run_tool_usage(spark, TableStore(spark, data_dir).path("tool_events"), out_dir or work_folder(spark, "tool-usage"))
