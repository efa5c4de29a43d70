"""Streaming audit of tool hook events.

Events are read as a stream in arrival order; each micro-batch is screened,
decided and audited with the same per-row rules as the batch operators in
:mod:`tillroll.operators.tools`, then appended to a Parquet sink.

* Redelivered events (identical rows sharing an ``event_id``) are emitted
  once through Spark's streaming de-duplication, whose state lives in the
  checkpoint. With no ``dedup_horizon`` the state keeps every id, so a copy
  is dropped however late it comes; with a horizon (say ``"2 days"`` of
  arrival time) the state is bounded and copies must arrive within it.
* Late events are never dropped: the only watermark is on arrival time
  (``received_at``) and bounds de-duplication state, not lateness of
  ``event_time``.
* The file sink and the checkpoint together make the output exactly-once:
  a stopped job restarted from its checkpoint neither loses nor repeats an
  event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.tools import tool_audit
from tillroll.sources.tables import TableStore, work_folder
from tillroll.streaming.state import state_on_disk

AUDIT_COLUMNS = ["event_id", "session_id", "seq", "event", "tool", "input", "result_preview",
                 "screen_decision", "screen_reason", "risk", "decision", "reason"]


def audit_stream(events: DataFrame, policy: DataFrame, dedup_horizon: str | None = None,
                 preview: int = 100) -> DataFrame:
    """The audited stream: one row per distinct pre- or post-use event.

    Copies are dropped from the finished rows, so other events never enter the
    state and whole tool results are never shuffled.
    """
    if dedup_horizon:
        rows = tool_audit(events, policy, preview, keep=["received_at"])
        rows = rows.withWatermark("received_at", dedup_horizon).dropDuplicatesWithinWatermark(["event_id"])
    else:
        rows = tool_audit(events, policy, preview).dropDuplicates(["event_id"])
    return rows.select(*AUDIT_COLUMNS)


def start_tool_audit(spark: SparkSession, source: str, policy: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True, dedup_horizon: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the audit stream from Parquet event files under ``source``.

    Files land directly in ``source`` or in ``key=value`` sub-folders (one
    per delivery, for example ``delivery=2025-06-01``).

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the query keeps running on new files.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)
    writer = (audit_stream(events, policy, dedup_horizon).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def run_tool_audit(spark: SparkSession, source: str, policy: DataFrame, sink: str, checkpoint: str,
                   dedup_horizon: str | None = None) -> DataFrame:
    """Process every event now present under ``source`` and return the sink's rows."""
    query = start_tool_audit(spark, source, policy, sink, checkpoint, True, dedup_horizon)
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_tool_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the ``tool_events`` table of ``data_dir`` as a stream into a sink table.

    The table must be a folder of Parquet files (as Spark writes tables);
    each run processes the files present. With the same ``out_dir`` it resumes
    from the last run's checkpoint; without one it starts anew in its own folder.
    """
    store = TableStore(spark, data_dir)
    out = out_dir or work_folder(spark, "tool-audit")
    return run_tool_audit(spark, store.path("tool_events"), store.read("tool_policy"),
                          f"{out}/tool_audit.parquet", f"{out}/_checkpoint")
