"""Blocked calls, streamed usage, retried requests and checked figures, on made-up logs."""

import datetime as dt
import sys
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tillroll.functions import json_string_field
from tillroll.operators import figures as FG
from tillroll.operators import inference as I
from tillroll.operators import tools as T
from tillroll.operators import transcripts as TR
from tillroll.sources.tables import TableStore
from tillroll.streaming.tool_usage import run_tool_usage

# Python workers cannot import this test module, so its client travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENTS = ("event_id bigint, session_id string, seq bigint, hook_event_name string, tool_name string, tool_use_id string, "
          "tool_input string, tool_result string, user_response string, event_time timestamp, received_at timestamp")
NOON = dt.datetime(2025, 6, 1, 12)


@pytest.mark.parametrize("text,value", [  # made-up tool inputs
    ('{"command":"a","command":"sudo"}', "sudo"), ('{"command":"sudo","command":5}', ""), ('{"command":"a","x":[{"y":1,"y":2}]}', "a"),
    ('{"command":"a"} x', ""), ("{'command':'a'}", ""), ('{"command":"a"', ""), ('[{"command":"a"}]', ""), (None, ""), ("", ""),
    ('{"command":"a"},{"command":"b"}', ""), ('{"a":1},"v":{"command":"x"}', ""), ('{"command":"q\\u0041\\n"}', "qA\n"),
    ('{"command":"a","x":NaN}', ""), ('{"command":null}', "")])
def test_json_string_field(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(json_string_field("t", "command").alias("v")).first()
    assert row.v == value


def event(i, kind, tool="Bash", use="u1", text='{"command": "sudo ls"}', minutes=0, session="s", answer=None, result=None):
    at = NOON + dt.timedelta(minutes=minutes)
    return (i, session, i, kind, tool, use, text, result, answer, at, at)


def test_blocked_calls_that_ran(spark):
    events = [event(1, "PreToolUse"), event(1, "PreToolUse"), event(3, "PostToolUse", minutes=5, result="late"),
              event(4, "PostToolUse", minutes=-5, result="r" * 101), event(2, "PostToolUse", minutes=-5, result="first"),
              event(5, "PreToolUse", use="u2"), event(6, "PostToolUse", use="u2", session="t"), event(7, "PreToolUse", use=None),
              event(8, "PostToolUse", use=None), event(9, "PreToolUse", tool="Mail", use="u3"), event(10, "PostToolUse", tool=None, use="u3"),
              event(11, "PreToolUse", use="u4", text='{"command": "ls"}'), event(12, "PostToolUse", use="u4")]
    policy = spark.createDataFrame([("Bash", "low"), ("Mail", "high")], "tool_name string, risk string")
    found = sorted(tuple(r) for r in T.blocked_calls_that_ran(spark.createDataFrame(events, EVENTS), policy).collect())
    assert found == [(1, "s", "Bash", "Dangerous: sudo", None, 2, "first"), (9, "s", "Mail", None, T.REASON_HIGH, 10, "")]


def test_usage_corrects_reported_hours_and_counts_copies_once(spark, odd_dir, scratch):
    events = TableStore(spark, odd_dir).read("tool_events")
    cut = F.lit(events.agg(F.percentile_approx("received_at", 0.5)).first()[0])
    early = events.where(F.col("received_at") <= cut)
    early.write.parquet(f"{scratch}/landing/d=1")
    first = {(r.hour, r.tool): r for r in run_tool_usage(spark, f"{scratch}/landing", f"{scratch}/usage").collect()}
    # The second delivery repeats some events and brings late ones.
    events.where(F.col("received_at") > cut).union(early.limit(50)).write.parquet(f"{scratch}/landing/d=2")
    found = {tuple(r) for r in run_tool_usage(spark, f"{scratch}/landing", f"{scratch}/usage").collect()}
    want = {tuple(r) for r in T.usage_counts(events.dropDuplicates(["event_id"])).collect()}
    assert found == want
    assert any((r[0], r[1]) in first and tuple(first[r[0], r[1]]) != r for r in found)
    assert {tuple(r) for r in run_tool_usage(spark, f"{scratch}/landing", f"{scratch}/usage").collect()} == want


@dataclass
class Reply:
    text_blocks: list


class CountingClient:
    """Notes every prompt it is sent in a folder of its own."""

    def __init__(self, log):
        self.log = Path(log)
        self.log.mkdir(exist_ok=True)

    def ask(self, messages, model, system_prompt=None):
        prompt = messages[-1]["text"]
        with open(self.log / str(abs(hash(prompt)) % 97), "a") as out:
            out.write(f"{prompt}\n")
        if prompt == "crash":
            raise SystemExit("the worker is gone")
        if prompt.startswith("no"):
            raise ValueError("refused")
        return Reply([prompt.upper(), None, "!"])


def sent(log):
    return sorted(line for f in Path(log).glob("*") for line in f.read_text().splitlines())


def test_answered_prompts_are_never_sent_again(spark, scratch):
    log, answers = f"{scratch}/log", f"{scratch}/answers"
    schema = "request_id string, reason string, prompt string"
    rows = [("a", "failed", "hi"), ("b", "failed", "no way"), ("c", "unfinished", None), ("d", "unfinished", "")]
    run = lambda rows: {r.request_id: (r.response, r.error) for r in I.ask_once(
        spark.createDataFrame(rows, schema), lambda: CountingClient(log), "m", answers, parallel_calls=1).collect()}
    want = {"a": ("HI!", None), "b": (None, "refused"), "c": (None, None), "d": ("!", None)}
    assert run(rows) == want and sent(log) == ["", "hi", "no way"]
    assert run(rows) == want and sent(log) == ["", "hi", "no way", "no way"]
    with pytest.raises(Exception, match="gone|crash|worker"):
        run([*rows[:1], ("e", "failed", "new"), ("f", "failed", "crash")])
    assert run([("e", "failed", "new")]) == {"e": ("NEW!", None)}
    assert sent(log).count("new") == 1 and sent(log).count("hi") == 1


def test_requests_that_need_a_retry(spark):
    block = lambda text, kind="text": (kind, text)
    rows = [  # made-up conversations
        (1, "ok", 1, "user", [block("q")], None), (2, "ok", 2, "result", [], True), (3, "ok", 3, "result", [], False),
        (4, "bad", 5, "user", [block("second")], None), (5, "bad", 4, "user", [block("x", "image")], None),
        (6, "bad", 4, "user", [block("fi"), block(None), block("rst")], None), (7, "bad", 9, "result", [], True),
        (8, "open", 1, "assistant", [block("a")], None), (9, "empty", 1, "user", [block(None)], None)]
    messages = spark.createDataFrame(rows, "message_id bigint, request_id string, seq bigint, kind string, "
                                           "blocks array<struct<kind: string, text: string>>, is_error boolean")
    assert sorted(tuple(r) for r in TR.unanswered_requests(messages).collect()) == [
        ("bad", "failed", "first"), ("empty", "unfinished", ""), ("open", "unfinished", None)]


def test_figures_in_a_narrative():
    numbers = FG.json_numbers('{"a": [698934218.39, {"b": -3}], "$5": "7", "c": 1.5e3, "c": 0.125}')
    assert numbers == [Decimal("-3"), Decimal("0.125"), Decimal("1500"), Decimal("698934218.39")]
    text = "$698.9M or $699M, not $698M; $1,500 and $1,5000; $1K $2K $5 $7 $0.12 $0.13 $0.124 $3.$"
    found = FG.figures(text, numbers)
    assert [f[1] for f in found] == ["$698.9M", "$699M", "$698M", "$1,500", "$1,500", "$1K", "$2K", "$5", "$7", "$0.12", "$0.13", "$0.124", "$3"]
    assert [f[3] for f in found] == [True, True, False, True, True, True, True, False, False, True, True, False, False]
    assert found[0][2] == 698.9e6 and [f[0] for f in found] == list(range(1, 14))


@pytest.mark.parametrize("text", [None, "", "{'a': 5}", '{"a": 5} 5', '{"a": NaN, "b": 5}', "[" * 100_000])
def test_broken_data_supports_nothing(text):
    assert FG.json_numbers(text) == []


def test_checked_figures_of_runs(spark):
    runs = spark.createDataFrame([(1, "all", "$5 and $6", '{"n": 5}'), (2, "x", None, "5"), (3, "x", "none", "5"), (4, "x", "$7", None)],
                                 "run_id bigint, report_key string, insights string, analysis_data_json string")
    assert sorted(tuple(r) for r in FG.checked_figures(runs).collect()) == [
        (1, 1, "all", "$5", 5.0, True), (1, 2, "all", "$6", 6.0, False), (4, 1, "x", "$7", 7.0, False)]
