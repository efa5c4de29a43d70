"""Folds over recorded agent conversations.

Input rows are messages: ``session_id``, ``request_id``, ``seq`` (order in
the session), ``kind`` (system, user, assistant, result, ...) and ``blocks``,
a list of ``(kind, text, tool_name, tool_use_id, input_json, is_error)``
structs; result messages also carry ``duration_ms``, ``num_turns``,
``cost_usd`` and ``is_error``.

Per-request folds are single aggregations whose map side reduces each
request's messages before the shuffle (``max_by``, ``count_if``). Only the
text joins collect a request's or a turn's own text, which is the size of
the output row itself. Turn numbering uses the bucketed running count of
:mod:`tillroll.operators.ranking`, so a session holding a tenth of all
messages is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordered_positions

MESSAGE_KINDS = ["user", "assistant", "system", "result"]
BLOCK_KINDS = ["text", "thinking", "tool_use", "tool_result"]


def message_text(blocks: Column | str = "blocks") -> Column:
    """Text of a message: its ``text`` blocks joined in list order, no separator."""
    b = F.col(blocks) if isinstance(blocks, str) else blocks
    texts = F.filter(b, lambda x: (x["kind"] == "text") & x["text"].isNotNull())
    return F.array_join(F.transform(texts, lambda x: x["text"]), "")


def _has_text_block(blocks: str = "blocks") -> Column:
    return F.exists(F.col(blocks), lambda x: x["kind"] == "text")


def _joined_in_order(entries: Column) -> Column:
    """Join ``(seq, ..., text)`` structs collected per group in sequence order."""
    return F.array_join(F.transform(F.sort_array(entries), lambda e: e["t"]), "")


def _request_fold(messages: DataFrame) -> DataFrame:
    """One aggregation per request computing every per-request fold."""
    is_asst = F.col("kind") == "assistant"
    is_result = F.col("kind") == "result"
    last_tool = F.try_element_at(F.filter("blocks", lambda x: x["kind"] == "tool_use"), F.lit(-1))
    return messages.groupBy("request_id").agg(
        F.min("session_id").alias("session_id"),
        F.collect_list(F.when(is_asst, F.struct(F.col("seq").alias("s"), F.col("message_id").alias("m"),
                                                  message_text().alias("t")))).alias("_texts"),
        F.max_by(F.struct(F.col("duration_ms"), F.col("cost_usd"), F.col("num_turns"),
                          F.col("is_error")), F.when(is_result, F.col("seq"))).alias("_result"),
        F.bool_or(is_result & F.coalesce(F.col("is_error"), F.lit(False))).alias("_any_error"),
        F.max_by(F.struct(last_tool["tool_name"].alias("name"), last_tool["input_json"].alias("input")),
                 F.when(is_asst & last_tool.isNotNull(), F.col("seq"))).alias("_tool"),
    )


def response_text(messages: DataFrame) -> DataFrame:
    """Per request, the assistant's text blocks joined in message and block order."""
    return _request_fold(messages).select("request_id", _joined_in_order(F.col("_texts")).alias("response"))


def run_metrics(messages: DataFrame) -> DataFrame:
    """Per request, metrics of its last result message and any-error status."""
    f = _request_fold(messages)
    return f.select(
        "request_id",
        F.col("_result.duration_ms").alias("duration_ms"),
        F.col("_result.cost_usd").alias("cost_usd"),
        F.col("_result.num_turns").alias("num_turns"),
        F.col("_result.is_error").alias("is_error"),
        F.when(F.col("_any_error"), F.lit("ResultError")).alias("error_type"))


def last_tool_call(messages: DataFrame) -> DataFrame:
    """Per request, name and input of the last tool use the assistant asked for."""
    return _request_fold(messages).select(
        "request_id", F.col("_tool.name").alias("tool_name"), F.col("_tool.input").alias("tool_input"))


def request_digest(messages: DataFrame) -> DataFrame:
    """Per request, the reply an agent query route returns: text, last tool, metrics."""
    f = _request_fold(messages)
    return f.select(
        "request_id", "session_id",
        _joined_in_order(F.col("_texts")).alias("response"),
        F.col("_tool.name").alias("last_tool_name"),
        F.col("_tool.input").alias("last_tool_input"),
        F.col("_result.duration_ms").alias("duration_ms"),
        F.col("_result.cost_usd").alias("cost_usd"),
        F.col("_result.num_turns").alias("num_turns"),
        F.col("_result.is_error").alias("is_error"),
        F.when(F.col("_any_error"), F.lit("ResultError")).alias("error_type"))


def _count_blocks(kind: str) -> Column:
    return F.size(F.filter("blocks", lambda x: x["kind"] == F.lit(kind)))


def message_type_counts(messages: DataFrame) -> DataFrame:
    """Per session, counts of the four message kinds and of block kinds in assistant messages."""
    is_asst = F.col("kind") == "assistant"
    kinds = [F.count_if(F.col("kind") == k).alias(f"{k}_messages") for k in MESSAGE_KINDS]
    blocks = [F.sum(F.when(is_asst, _count_blocks(k)).otherwise(F.lit(0))).cast("long").alias(f"{k}_blocks")
              for k in BLOCK_KINDS]
    return messages.groupBy("session_id").agg(*kinds, *blocks).select(
        "session_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                        for c in [f"{k}_messages" for k in MESSAGE_KINDS] + [f"{k}_blocks" for k in BLOCK_KINDS]])


def numbered_turns(messages: DataFrame, **kw) -> DataFrame:
    """User and assistant messages with their text and ``turn``.

    ``turn`` counts the questions of the session at or before the message
    (a question is a user message with at least one text block); messages
    before the first question get turn 0. Only the joined text travels
    through the shuffle, not the block lists.
    """
    is_q = ((F.col("kind") == "user") & _has_text_block()).cast("long")
    base = (messages.filter(F.col("kind").isin("user", "assistant"))
            .select("session_id", "seq", "message_id", "kind", is_q.alias("_is_q"),
                    message_text().alias("_text")))
    pos = ordered_positions(base, order=[("seq", False), ("message_id", False)],
                            by=["session_id"], value="_is_q", **kw)
    return pos.withColumn("turn", F.col("_running").cast("long")).drop("_pos", "_running", "_group_n",
                                                                      "_group_total")


def turn_pairs(messages: DataFrame, **kw) -> DataFrame:
    """One ``(question, response)`` row per user question, in conversation order.

    A single aggregation per turn takes the question row's text and gathers
    the turn's assistant texts; no join is needed.
    """
    turns = numbered_turns(messages, **kw)
    kept = turns.filter((F.col("turn") > 0) & ((F.col("_is_q") == 1) | (F.col("kind") == "assistant")))
    is_asst = F.col("kind") == "assistant"
    return (kept.groupBy("session_id", "turn")
            .agg(F.max(F.when(F.col("_is_q") == 1, F.col("_text"))).alias("question"),
                 F.collect_list(F.when(is_asst, F.struct(F.col("seq").alias("s"), F.col("message_id").alias("m"),
                                                          F.col("_text").alias("t")))).alias("_texts"))
            .select("session_id", "turn", "question", _joined_in_order(F.col("_texts")).alias("response")))


def session_questions(messages: DataFrame, **kw) -> DataFrame:
    """The questions of each session with their 1-based turn, for replaying."""
    turns = numbered_turns(messages, **kw)
    return turns.filter(F.col("_is_q") == 1).select("session_id", "turn", "seq", F.col("_text").alias("question"))


def first_user_prompts(messages: DataFrame) -> DataFrame:
    """One prompt per request: the text of its lowest-seq user message, empty if it has none."""
    is_user = F.col("kind") == "user"
    first = F.min_by(message_text(), F.when(is_user, F.struct("seq", "message_id")))
    return (messages.filter(F.col("request_id").isNotNull() | is_user)
            .groupBy("request_id").agg(F.coalesce(first, F.lit("")).alias("prompt")))


def unanswered_requests(messages: DataFrame) -> DataFrame:
    """``(request_id, reason, prompt)`` for every request that failed or has no result message.

    The last result message decides. ``prompt`` is the text of the first user message
    with a text block, and NULL where there is none. Everything is one aggregation.
    """
    at = F.struct("seq", "message_id")
    asked = (F.col("kind") == "user") & _has_text_block()
    folded = messages.groupBy("request_id").agg(
        F.max_by(F.struct("is_error"), F.when(F.col("kind") == "result", at)).alias("_result"),
        F.min_by(message_text(), F.when(asked, at)).alias("prompt"))
    reason = F.when(F.col("_result").isNull(), F.lit("unfinished")).when(F.col("_result.is_error"), F.lit("failed"))
    return folded.withColumn("reason", reason).where("reason IS NOT NULL").select("request_id", "reason", "prompt")


def session_requests(messages: DataFrame) -> DataFrame:
    """Per session: requests, those without a result or with an error, and what their last results cost.

    Messages are folded to one row per request first, so a session with many requests is no hot key.
    """
    is_result = F.col("kind") == "result"
    requests = messages.groupBy("session_id", "request_id").agg(
        F.max_by(F.struct("cost_usd", "duration_ms"), F.when(is_result, F.struct("seq", "message_id"))).alias("_last"),
        F.max(is_result & F.coalesce("is_error", F.lit(False))).alias("_failed"))
    return requests.groupBy("session_id").agg(
        F.count("*").alias("requests"), F.count_if(F.col("_last").isNull()).alias("unfinished_requests"),
        F.count_if("_failed").alias("failed_requests"), F.sum("_last.cost_usd").alias("cost_usd"),
        F.sum("_last.duration_ms").alias("duration_ms"))
