"""Agent log jobs over recorded messages (``chat_messages``) and tool hook
events (``tool_events``, ``tool_policy``).

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Model-calling jobs take a ``client_factory`` from the caller and write their
results to ``out_dir`` before returning them, so the model is asked once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import inference as I
from tillroll.operators import tools as TL
from tillroll.operators import transcripts as TR
from tillroll.sources.tables import TableStore, work_folder


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("chat_messages")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("tool_events")


def load_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("tool_policy")


def response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the assistant's reply text."""
    return TR.response_text(load_messages(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, metrics of its final result message."""
    return TR.run_metrics(load_messages(spark, data_dir))


def last_tool_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the last tool the assistant asked to use."""
    return TR.last_tool_call(load_messages(spark, data_dir))


def request_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, response text, last tool call and run metrics in one row."""
    return TR.request_digest(load_messages(spark, data_dir))


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, message and block kind counts."""
    return TR.message_type_counts(load_messages(spark, data_dir))


def turn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question and response pairs of each session in conversation order."""
    return TR.turn_pairs(load_messages(spark, data_dir))


def screen_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shell commands of pre-use events screened for dangerous substrings."""
    return TL.screen_commands(load_events(spark, data_dir))


def tool_risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permission decisions by tool risk and recorded user answer."""
    return TL.tool_risk_decisions(load_events(spark, data_dir), load_policy(spark, data_dir))


def tool_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permission request counts per tool, risk and decision."""
    return TL.tool_decision_summary(load_events(spark, data_dir), load_policy(spark, data_dir))


def tool_call_latency(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per tool: calls, unpaired hook events, latency and late deliveries."""
    return TL.tool_call_latency(load_events(spark, data_dir), late_after_seconds)


TOOL_CALL_LATENCY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM tool_events
  WHERE hook_event_name IN ('PreToolUse', 'PostToolUse') AND tool_use_id IS NOT NULL ORDER BY event_id),
c AS (
  SELECT tool_use_id,
         coalesce(max(CASE WHEN hook_event_name = 'PreToolUse' THEN tool_name END), max(tool_name), 'unknown') AS tool,
         min(CASE WHEN hook_event_name = 'PreToolUse' THEN epoch_us(event_time) END) AS pre,
         min(CASE WHEN hook_event_name = 'PostToolUse' THEN epoch_us(event_time) END) AS post,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 300000000) AS late
  FROM e GROUP BY tool_use_id)
SELECT tool, count(*) AS calls,
       count(*) FILTER (WHERE pre IS NOT NULL AND post IS NOT NULL) AS paired_calls,
       count(*) FILTER (WHERE post IS NULL) AS pre_only,
       count(*) FILTER (WHERE pre IS NULL) AS post_only,
       avg(CASE WHEN pre IS NOT NULL AND post IS NOT NULL THEN (post - pre) / 1000.0 END) AS avg_latency_ms,
       max(CASE WHEN pre IS NOT NULL AND post IS NOT NULL THEN (post - pre) / 1000.0 END) AS max_latency_ms,
       CAST(sum(late) AS BIGINT) AS late_events
FROM c GROUP BY tool ORDER BY tool
"""


def session_tool_latency(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per session and tool: calls, paired calls and latency percentiles."""
    return TL.session_tool_latency(load_events(spark, data_dir), late_after_seconds)


def audit_log(spark: SparkSession, data_dir: str, preview: int = 100) -> DataFrame:
    """Audit records of tool use."""
    return TL.audit_log(load_events(spark, data_dir), preview)


AUDIT_LOG_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM tool_events
  WHERE hook_event_name IN ('PreToolUse', 'PostToolUse') ORDER BY event_id)
SELECT event_id, session_id, seq,
       CASE WHEN hook_event_name = 'PreToolUse' THEN 'pre_tool_use' ELSE 'post_tool_use' END AS event,
       coalesce(tool_name, 'unknown') AS tool,
       CASE WHEN hook_event_name = 'PreToolUse' THEN tool_input END AS input,
       CASE WHEN hook_event_name = 'PostToolUse' THEN
         CASE WHEN length(coalesce(tool_result, '')) > 100 THEN substring(tool_result, 1, 100) || '...'
              ELSE coalesce(tool_result, '') END END AS result_preview
FROM e
"""

MESSAGE_TYPE_COUNTS_SQL = """
SELECT session_id,
       count(*) FILTER (WHERE kind = 'user') AS user_messages,
       count(*) FILTER (WHERE kind = 'assistant') AS assistant_messages,
       count(*) FILTER (WHERE kind = 'system') AS system_messages,
       count(*) FILTER (WHERE kind = 'result') AS result_messages,
       CAST(coalesce(sum(CASE WHEN kind = 'assistant' THEN len(list_filter(blocks, lambda b: b.kind = 'text')) END), 0)
            AS BIGINT) AS text_blocks,
       CAST(coalesce(sum(CASE WHEN kind = 'assistant' THEN len(list_filter(blocks, lambda b: b.kind = 'thinking')) END), 0)
            AS BIGINT) AS thinking_blocks,
       CAST(coalesce(sum(CASE WHEN kind = 'assistant' THEN len(list_filter(blocks, lambda b: b.kind = 'tool_use')) END), 0)
            AS BIGINT) AS tool_use_blocks,
       CAST(coalesce(sum(CASE WHEN kind = 'assistant'
                              THEN len(list_filter(blocks, lambda b: b.kind = 'tool_result')) END), 0)
            AS BIGINT) AS tool_result_blocks
FROM chat_messages GROUP BY session_id
"""

RUN_METRICS_SQL = """
WITH r AS (
  SELECT request_id, duration_ms, cost_usd, num_turns, is_error,
         row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) AS rn
  FROM chat_messages WHERE kind = 'result'),
e AS (SELECT request_id, bool_or(coalesce(is_error, false)) AS any_err
      FROM chat_messages WHERE kind = 'result' GROUP BY request_id),
q AS (SELECT DISTINCT request_id FROM chat_messages)
SELECT q.request_id, r.duration_ms, r.cost_usd, r.num_turns, r.is_error,
       CASE WHEN e.any_err THEN 'ResultError' END AS error_type
FROM q LEFT JOIN r ON q.request_id = r.request_id AND r.rn = 1 LEFT JOIN e ON q.request_id = e.request_id
"""

RESPONSE_TEXT_SQL = """
WITH b AS (
  SELECT request_id, seq, message_id, u.i AS pos, u.b AS blk
  FROM chat_messages, LATERAL (SELECT unnest(blocks) AS b, generate_subscripts(blocks, 1) AS i) u
  WHERE kind = 'assistant'),
t AS (
  SELECT request_id, string_agg(blk.text, '' ORDER BY seq, message_id, pos) AS response
  FROM b WHERE blk.kind = 'text' AND blk.text IS NOT NULL GROUP BY request_id),
q AS (SELECT DISTINCT request_id FROM chat_messages)
SELECT q.request_id, coalesce(t.response, '') AS response FROM q LEFT JOIN t ON q.request_id = t.request_id
"""

LAST_TOOL_CALL_SQL = """
WITH b AS (
  SELECT request_id, seq, u.i AS pos, u.b AS blk
  FROM chat_messages, LATERAL (SELECT unnest(blocks) AS b, generate_subscripts(blocks, 1) AS i) u
  WHERE kind = 'assistant'),
t AS (
  SELECT request_id, blk.tool_name AS tool_name, blk.input_json AS tool_input,
         row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, pos DESC) AS rn
  FROM b WHERE blk.kind = 'tool_use'),
q AS (SELECT DISTINCT request_id FROM chat_messages)
SELECT q.request_id, t.tool_name, t.tool_input FROM q LEFT JOIN t ON q.request_id = t.request_id AND t.rn = 1
"""

TOOL_RISK_DECISIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM tool_events WHERE hook_event_name = 'PreToolUse' ORDER BY event_id),
j AS (
  SELECT e.event_id, coalesce(e.tool_name, 'unknown') AS tool, coalesce(p.risk, 'unknown') AS risk,
         regexp_replace(e.user_response, '^\\s+|\\s+$', '', 'g') AS answer,
         CASE WHEN json_valid(e.tool_input) AND json_type(e.tool_input) = 'OBJECT'
                   AND json_type(e.tool_input, '$.action') = 'VARCHAR'
              THEN json_extract_string(e.tool_input, '$.action') ELSE '' END AS action
  FROM e LEFT JOIN tool_policy p ON e.tool_name = p.tool_name),
d AS (
  SELECT *, CASE WHEN risk IN ('exempt', 'low') THEN 'allow'
                 WHEN risk = 'high' THEN CASE WHEN answer = 'CONFIRM' THEN 'allow' ELSE 'block' END
                 ELSE CASE WHEN lower(answer) IN ('y', 'yes') THEN 'allow' ELSE 'block' END END AS decision
  FROM j)
SELECT event_id, tool, risk, decision,
       CASE WHEN decision = 'allow' THEN NULL
            WHEN risk = 'high' THEN 'User did not confirm high-risk operation'
            WHEN risk = 'medium' THEN 'User denied medium-risk tool'
            ELSE 'User denied unknown tool' END AS reason,
       risk = 'medium' AND action = 'delete' AS delete_flag
FROM d
"""

SCREEN_COMMANDS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM tool_events WHERE hook_event_name = 'PreToolUse' ORDER BY event_id),
c AS (
  SELECT event_id, session_id, seq, tool_name,
         CASE WHEN tool_name = 'Bash' AND json_valid(tool_input) AND json_type(tool_input) = 'OBJECT'
                   AND json_type(tool_input, '$.command') = 'VARCHAR'
              THEN json_extract_string(tool_input, '$.command') ELSE '' END AS command
  FROM e)
SELECT event_id, session_id, seq, tool_name, command,
       CASE WHEN contains(command, 'rm -rf') OR contains(command, 'sudo') OR contains(command, '> /dev/')
                 OR contains(command, 'mkfs') THEN 'block' ELSE 'allow' END AS decision,
       CASE WHEN contains(command, 'rm -rf') THEN 'Dangerous: rm -rf'
            WHEN contains(command, 'sudo') THEN 'Dangerous: sudo'
            WHEN contains(command, '> /dev/') THEN 'Dangerous: > /dev/'
            WHEN contains(command, 'mkfs') THEN 'Dangerous: mkfs' END AS reason
FROM c
"""


def blocked_calls_that_ran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool calls that ran although the rules block them, with the reasons and the first result."""
    return TL.blocked_calls_that_ran(load_events(spark, data_dir), load_policy(spark, data_dir))


BLOCKED_CALLS_THAT_RAN_SQL = f"""
WITH screened AS ({SCREEN_COMMANDS_SQL}), decided AS ({TOOL_RISK_DECISIONS_SQL}), audited AS ({AUDIT_LOG_SQL}),
e AS (SELECT DISTINCT ON (event_id) * FROM tool_events ORDER BY event_id)
SELECT e.event_id, e.session_id, coalesce(e.tool_name, 'unknown') AS tool, screened.reason AS command_reason,
       decided.reason AS permission_reason, p.event_id AS result_event_id, audited.result_preview
FROM e JOIN screened ON e.event_id = screened.event_id JOIN decided ON e.event_id = decided.event_id
     JOIN e AS p ON p.hook_event_name = 'PostToolUse' AND p.session_id = e.session_id AND p.tool_use_id = e.tool_use_id
     JOIN audited ON p.event_id = audited.event_id
WHERE screened.decision = 'block' OR decided.decision = 'block'
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY p.event_time, p.event_id) = 1
"""


def agent_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each session cost, how many of its requests failed and how many of its tool calls were blocked."""
    requests = TR.session_requests(load_messages(spark, data_dir))
    calls = TL.blocked_call_counts(load_events(spark, data_dir), load_policy(spark, data_dir))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return requests.join(calls, "session_id", "full").select(
        "session_id", count("requests"), count("unfinished_requests"), count("failed_requests"), "cost_usd", "duration_ms",
        count("tool_calls"), count("blocked_calls"))


AGENT_SESSION_REPORT_SQL = f"""
WITH r AS (
  SELECT session_id, request_id, bool_or(kind = 'result') AS done, coalesce(bool_or(kind = 'result' AND is_error), false) AS failed
  FROM chat_messages GROUP BY ALL),
last AS (
  SELECT session_id, cost_usd, duration_ms FROM chat_messages WHERE kind = 'result'
  QUALIFY row_number() OVER (PARTITION BY session_id, request_id ORDER BY seq DESC, message_id DESC) = 1),
cost AS (SELECT session_id, sum(cost_usd) AS cost_usd, CAST(sum(duration_ms) AS BIGINT) AS duration_ms FROM last GROUP BY 1),
calls AS (
  SELECT s.session_id, count(*) AS tool_calls, count(*) FILTER (s.decision = 'block' OR d.decision = 'block') AS blocked_calls
  FROM ({SCREEN_COMMANDS_SQL}) s JOIN ({TOOL_RISK_DECISIONS_SQL}) d ON s.event_id = d.event_id GROUP BY 1),
ids AS (SELECT session_id FROM chat_messages UNION SELECT session_id FROM tool_events),
n AS (
  SELECT session_id, count(*) AS requests, count(*) FILTER (NOT done) AS unfinished, count(*) FILTER (failed) AS failed
  FROM r GROUP BY 1)
SELECT ids.session_id, coalesce(requests, 0) AS requests, coalesce(unfinished, 0) AS unfinished_requests,
       coalesce(failed, 0) AS failed_requests, cost_usd, duration_ms, coalesce(tool_calls, 0) AS tool_calls,
       coalesce(blocked_calls, 0) AS blocked_calls
FROM ids LEFT JOIN n USING (session_id) LEFT JOIN cost USING (session_id) LEFT JOIN calls USING (session_id)
"""


def retry_failed_requests(spark: SparkSession, data_dir: str, client_factory: Callable[[], object], model: str,
                          out_dir: str | None = None) -> DataFrame:
    """Send the requests that failed or never finished to the model again.

    Answers are saved in ``out_dir`` one by one. A later run with the same
    folder returns them and sends only what has no answer yet. What each run
    returns is a table of its own there.
    """
    out = out_dir or work_folder(spark, "retries")
    run = f"retries_{uuid.uuid4().hex}"
    store = TableStore(spark, out)
    requests = TR.unanswered_requests(load_messages(spark, data_dir))
    store.save(I.ask_once(requests, client_factory, model, f"{out}/answers"), run)
    return store.read(run)


def generate_text(spark: SparkSession, data_dir: str, client_factory: Callable[[], object],
                  model: str, system_prompt: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Ask the model once per request with the request's first user message.

    Results are written to ``<out_dir>/text_generations.parquet`` and read
    back, so later reads never repeat a model call.
    """
    prompts = TR.first_user_prompts(load_messages(spark, data_dir))
    results = I.generate_text(prompts, client_factory, model, system_prompt)
    store = TableStore(spark, out_dir or work_folder(spark, "text-generations"))
    store.save(results, "text_generations")
    return store.read("text_generations")


def generate_dialogues(spark: SparkSession, data_dir: str, client_factory: Callable[[], object],
                       model: str, system_prompt: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Replay each session's questions through one conversation per session."""
    questions = TR.session_questions(load_messages(spark, data_dir))
    results = I.generate_dialogues(questions, client_factory, model, system_prompt)
    store = TableStore(spark, out_dir or work_folder(spark, "dialogues"))
    store.save(results, "dialogues")
    return store.read("dialogues")
