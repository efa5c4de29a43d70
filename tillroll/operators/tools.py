"""Rules applied to tool hook events: command screening, permissions, audit.

Input rows are hook events (``event_id``, ``session_id``, ``seq``,
``hook_event_name``, ``tool_name``, ``tool_input`` JSON text,
``tool_result``, ``user_response``). Redelivered events are identical rows
sharing an ``event_id`` and count once. These operators only classify
events; nothing is executed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.jsonfields import json_string_field
from tillroll.operators.ranking import ordered_positions

# Substrings that make a shell command dangerous, checked in this order.
BLOCKED_PATTERNS = ["rm -rf", "sudo", "> /dev/", "mkfs"]
SHELL_TOOL = "Bash"

PRE, POST = "PreToolUse", "PostToolUse"

REASON_MEDIUM = "User denied medium-risk tool"
REASON_HIGH = "User did not confirm high-risk operation"
REASON_UNKNOWN = "User denied unknown tool"


def _one_per_event(rows: DataFrame) -> DataFrame:
    """Keep one row per ``event_id`` of already-projected rows.

    Copies of an event are identical, so their projections are too; the
    operators project first and de-duplicate the narrow result, so the
    shuffle carries the output columns rather than whole events with their
    tool results.
    """
    return rows.dropDuplicates(["event_id"])


def screen_expr(command: Column, patterns: Sequence[str] = tuple(BLOCKED_PATTERNS)) -> tuple[Column, Column]:
    """``(decision, reason)`` for a command: block on the first listed pattern found."""
    reason = None
    for p in patterns:
        hit = F.instr(command, F.lit(p)) > 0
        text = F.lit("Dangerous: " + p)
        reason = F.when(hit, text) if reason is None else reason.when(hit, text)
    decision = F.when(reason.isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return decision, reason


def shell_command(tool_name: str = "tool_name", tool_input: str = "tool_input") -> Column:
    """The ``command`` of a shell tool call's JSON input; ``''`` for other tools."""
    return F.when(F.col(tool_name) == SHELL_TOOL, json_string_field(tool_input, "command")).otherwise(F.lit(""))


def screen_commands(events: DataFrame, patterns: Sequence[str] = tuple(BLOCKED_PATTERNS),
                    deduplicate: bool = True) -> DataFrame:
    """Screen shell commands of pre-use events against dangerous substrings."""
    pre = events.filter(F.col("hook_event_name") == PRE)
    cmd = pre.withColumn("command", shell_command())
    decision, reason = screen_expr(F.col("command"), patterns)
    out = cmd.select("event_id", "session_id", "seq", "tool_name", "command",
                     decision.alias("decision"), reason.alias("reason"))
    return _one_per_event(out) if deduplicate else out


def risk_decision_columns(events: DataFrame, policy: DataFrame) -> DataFrame:
    """Attach ``tool``, ``risk``, ``decision``, ``reason`` and ``delete_flag``."""
    tool = F.coalesce(F.col("tool_name"), F.lit("unknown"))
    rules = policy.select(F.col("tool_name").alias("_policy_tool"), F.col("risk").alias("_policy_risk"))
    j = events.join(rules, events["tool_name"] == F.col("_policy_tool"), "left")
    risk = F.coalesce(F.col("_policy_risk"), F.lit("unknown"))
    answer = F.regexp_replace(F.col("user_response"), r"(?U)^\s+|\s+$", "")
    yes = F.lower(answer).isin("y", "yes")
    confirmed = answer == F.lit("CONFIRM")
    decision = (F.when(risk.isin("exempt", "low"), F.lit("allow"))
                .when(risk == "high", F.when(F.coalesce(confirmed, F.lit(False)), F.lit("allow"))
                      .otherwise(F.lit("block")))
                .otherwise(F.when(F.coalesce(yes, F.lit(False)), F.lit("allow")).otherwise(F.lit("block"))))
    reason = (F.when(decision == "allow", F.lit(None).cast("string"))
              .when(risk == "high", F.lit(REASON_HIGH))
              .when(risk == "medium", F.lit(REASON_MEDIUM))
              .otherwise(F.lit(REASON_UNKNOWN)))
    delete_flag = (risk == "medium") & (json_string_field("tool_input", "action") == "delete")
    return (j.withColumn("tool", tool).withColumn("risk", risk)
            .withColumn("decision", decision).withColumn("reason", reason)
            .withColumn("delete_flag", delete_flag)
            .drop("_policy_tool", "_policy_risk"))


def tool_risk_decisions(events: DataFrame, policy: DataFrame) -> DataFrame:
    """Decide each permission request by tool risk and the recorded user answer."""
    pre = events.filter(F.col("hook_event_name") == PRE)
    return _one_per_event(risk_decision_columns(pre, policy).select(
        "event_id", "tool", "risk", "decision", "reason", "delete_flag"))


def tool_decision_summary(events: DataFrame, policy: DataFrame) -> DataFrame:
    """Requests per (tool, risk, decision) and how many were flagged deletes."""
    return (tool_risk_decisions(events, policy)
            .groupBy("tool", "risk", "decision")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("delete_flag")).alias("deletes_flagged")))


def audit_columns(events: DataFrame, preview: int = 100) -> DataFrame:
    """Audit fields of pre- and post-use events (input kept, result shortened)."""
    is_pre = F.col("hook_event_name") == PRE
    result = F.coalesce(F.col("tool_result"), F.lit(""))
    short = F.when(F.length(result) > preview,
                   F.concat(F.substring(result, 1, preview), F.lit("..."))).otherwise(result)
    return events.select(
        "*",
        F.when(is_pre, F.lit("pre_tool_use")).otherwise(F.lit("post_tool_use")).alias("event"),
        F.coalesce(F.col("tool_name"), F.lit("unknown")).alias("tool"),
        F.when(is_pre, F.col("tool_input")).alias("input"),
        F.when(~is_pre, short).alias("result_preview"))


def audit_log(events: DataFrame, preview: int = 100) -> DataFrame:
    """Audit records: inputs of pre-use events and shortened results of post-use events."""
    ev = events.filter(F.col("hook_event_name").isin(PRE, POST))
    return _one_per_event(audit_columns(ev, preview).select(
        "event_id", "session_id", "seq", "event", "tool", "input", "result_preview"))


def tool_audit(events: DataFrame, policy: DataFrame, preview: int = 100,
               patterns: Sequence[str] = tuple(BLOCKED_PATTERNS), keep: Sequence[str] = ()) -> DataFrame:
    """Audit rows with screening and permission decisions for pre-use events, and the columns in ``keep``.

    Works on batch and streaming input alike: every column is a per-row
    expression or a join with the small static policy table.
    """
    audited = audit_columns(events.filter(F.col("hook_event_name").isin(PRE, POST)), preview)
    decided = risk_decision_columns(audited, policy)
    is_pre = F.col("hook_event_name") == PRE
    decision, reason = screen_expr(shell_command(), patterns)
    return decided.select(
        "event_id", "session_id", "seq", "event", "tool", "input", "result_preview",
        F.when(is_pre, decision).alias("screen_decision"),
        F.when(is_pre, reason).alias("screen_reason"),
        F.when(is_pre, F.col("risk")).alias("risk"),
        F.when(is_pre, F.col("decision")).alias("decision"),
        F.when(is_pre, F.col("reason")).alias("reason"), *keep)


def blocked_calls_that_ran(events: DataFrame, policy: DataFrame, preview: int = 100) -> DataFrame:
    """Tool calls that a rule blocks although a result was recorded for them, with the earliest result.

    A call and its results share ``session_id`` and ``tool_use_id``. Results are
    reduced to the earliest of each call before they are joined, and both sides
    are spread by call, so a session with most of the events is no hot key.
    """
    screened, command_reason = screen_expr(shell_command())
    calls = risk_decision_columns(events.where(F.col("hook_event_name") == PRE), policy)
    blocked = _one_per_event(calls.where((F.col("decision") == "block") | (screened == "block")).select(
        "event_id", "session_id", "tool_use_id", "tool", command_reason.alias("command_reason"),
        F.col("reason").alias("permission_reason")))
    results = audit_columns(events.where((F.col("hook_event_name") == POST) & F.col("tool_use_id").isNotNull()), preview)
    earliest = results.groupBy("session_id", "tool_use_id").agg(
        F.min_by(F.struct("event_id", "result_preview"), F.struct("event_time", "event_id")).alias("_first"))
    return blocked.join(earliest, ["session_id", "tool_use_id"]).select(
        "event_id", "session_id", "tool", "command_reason", "permission_reason",
        F.col("_first.event_id").alias("result_event_id"), F.col("_first.result_preview").alias("result_preview"))


def usage_counts(events: DataFrame) -> DataFrame:
    """Calls, finished calls and blocked commands for each UTC hour of ``event_time`` and tool.

    Copies of events must have been dropped.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    is_pre = F.col("hook_event_name") == PRE
    screened, _ = screen_expr(shell_command())
    return (events.where(F.col("hook_event_name").isin(PRE, POST))
            .groupBy(hour.alias("hour"), F.coalesce("tool_name", F.lit("unknown")).alias("tool"))
            .agg(F.count_if(is_pre).alias("calls"), F.count_if(~is_pre).alias("finished_calls"),
                 F.count_if(is_pre & (screened == "block")).alias("blocked_commands")))


def tool_call_latency(events: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per tool: calls, paired and unpaired hook events, latency and late deliveries.

    Pre- and post-use events of one call share ``tool_use_id``. One
    aggregation per call takes the earliest pre and post event times (no
    self-join), a second aggregation per tool sums them up. Latency is post
    minus pre event time in milliseconds, over paired calls. An event is
    late when it was received more than ``late_after_seconds`` after it
    happened.
    """
    calls = _calls(events, late_after_seconds)
    paired = F.col("_pre").isNotNull() & F.col("_post").isNotNull()
    latency = F.when(paired, (F.col("_post") - F.col("_pre")) / 1000.0)
    return (calls.groupBy("tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(paired).alias("paired_calls"),
        F.count_if(F.col("_post").isNull()).alias("pre_only"),
        F.count_if(F.col("_pre").isNull()).alias("post_only"),
        F.avg(latency).alias("avg_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
        F.sum("_late").alias("late_events"))
        .orderBy("tool"))


def _calls(events: DataFrame, late_after_seconds: int) -> DataFrame:
    """One row per tool call (``tool_use_id``): tool, session, pre and post times, late events."""
    is_pre = F.col("hook_event_name") == PRE
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    ev = _one_per_event(events.filter(F.col("hook_event_name").isin(PRE, POST) & F.col("tool_use_id").isNotNull())
                        .select("event_id", "session_id", "tool_use_id", "hook_event_name", "tool_name",
                                "event_time", "received_at"))
    return ev.groupBy("tool_use_id").agg(
        F.coalesce(F.max(F.when(is_pre, F.col("tool_name"))), F.max("tool_name"), F.lit("unknown")).alias("tool"),
        F.coalesce(F.max(F.when(is_pre, F.col("session_id"))), F.max("session_id")).alias("session_id"),
        F.min(F.when(is_pre, F.unix_micros(F.col("event_time")))).alias("_pre"),
        F.min(F.when(~is_pre, F.unix_micros(F.col("event_time")))).alias("_post"),
        F.count_if(lag > late_after_seconds * 1_000_000).alias("_late"))


def session_tool_latency(events: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per session and tool: calls, paired calls, median, 95th percentile and maximum latency.

    A percentile is the smallest latency that as many percent of the paired
    calls don't exceed. It is read off exact ranks, which
    :func:`ordered_positions` counts in parallel also within one large session.
    """
    calls = _calls(events, late_after_seconds)
    paired = F.col("_pre").isNotNull() & F.col("_post").isNotNull()
    timed = calls.select("session_id", "tool", "_late", paired.cast("long").alias("_paired"),
                         F.when(paired, (F.col("_post") - F.col("_pre")) / 1000.0).alias("_latency"))
    ranked = ordered_positions(timed, order=[("_latency", False)], by=["session_id", "tool"], value="_paired")

    def percentile(percent: int) -> Column:
        return F.max(F.when(F.col("_pos") == F.ceil(F.col("_group_total") * percent / 100), F.col("_latency")))

    return (ranked.groupBy("session_id", "tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("_paired").alias("paired_calls"),
        percentile(50).alias("p50_latency_ms"),
        percentile(95).alias("p95_latency_ms"),
        F.max("_latency").alias("max_latency_ms"),
        F.sum("_late").alias("late_events"))
        .orderBy("session_id", "tool"))


def blocked_call_counts(events: DataFrame, policy: DataFrame) -> DataFrame:
    """``(session_id, tool_calls, blocked_calls)`` for every session with events.

    A call counts once, however often its event was delivered and whichever rules block it.
    """
    is_pre = F.col("hook_event_name") == PRE
    screened, _ = screen_expr(shell_command())
    judged = risk_decision_columns(events, policy).select(
        "event_id", "session_id", is_pre.alias("_call"), (is_pre & ((F.col("decision") == "block") | (screened == "block"))).alias("_blocked"))
    return _one_per_event(judged).groupBy("session_id").agg(
        F.count_if("_call").alias("tool_calls"), F.count_if("_blocked").alias("blocked_calls"))
