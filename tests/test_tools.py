"""Command screening, permission decisions and audit records on made-up events."""

import datetime as dt

from tillroll.operators import tools as T

SCHEMA = ("event_id bigint, session_id string, seq bigint, hook_event_name string, tool_name string, "
          "tool_use_id string, tool_input string, tool_result string, user_response string, "
          "event_time timestamp, received_at timestamp")
NOW = dt.datetime(2025, 6, 1)


def _ev(i, hook="PreToolUse", tool="Bash", inp=None, result=None, answer=None):
    return (i, "s1", i, hook, tool, f"t{i}", inp, result, answer, NOW, NOW)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _policy(spark):
    return spark.createDataFrame([("Bash", "low"), ("files", "medium"), ("notify", "high"), ("Read", "exempt")],
                                 "tool_name string, risk string")


def test_screen_names_first_pattern_in_list_order(spark):
    rows = [_ev(1, inp='{"command": "sudo rm -rf /"}'), _ev(2, inp='{"command": "SUDO ls"}'),
            _ev(3, inp='{"command": 5}'), _ev(4, inp='{"command": "cat x > /dev/null'),
            _ev(5, tool="Write", inp='{"command": "rm -rf /"}'), _ev(5, tool="Write", inp='{"command": "rm -rf /"}'),
            _ev(6, hook="PostToolUse", inp='{"command": "sudo"}')]
    out = {r.event_id: (r.command, r.decision, r.reason) for r in T.screen_commands(_events(spark, rows)).collect()}
    assert out == {1: ("sudo rm -rf /", "block", "Dangerous: rm -rf"), 2: ("SUDO ls", "allow", None),
                   3: ("", "allow", None), 4: ("", "allow", None), 5: ("", "allow", None)}


def test_text_after_a_json_object_makes_it_invalid(spark):
    # Made-up inputs: one sound object, then objects followed by something else.
    inputs = [' {"command": "sudo ls"} ', '{"command": "sudo ls"} trailing', '{"command": "sudo ls"}] [{}',
              '{"command": "sudo ls"}} x', '{"command": "sudo ls"}, {"command": "ls"}', '[{"command": "sudo ls"}]']
    rows = [_ev(i, inp=text) for i, text in enumerate(inputs)]
    out = {r.event_id: r.command for r in T.screen_commands(_events(spark, rows)).collect()}
    assert out == {0: "sudo ls"} | dict.fromkeys(range(1, 6), "")


def test_latency_percentiles_are_exact_ranks(spark):
    rows = []
    for i in range(1, 41):
        pre, post = _ev(2 * i), _ev(2 * i + 1, hook="PostToolUse")
        rows += [(*pre[:5], f"u{i}", *pre[6:]),
                 (*post[:5], f"u{i}", *post[6:9], NOW + dt.timedelta(milliseconds=i), NOW)]
    rows.append(_ev(100))
    row = T.session_tool_latency(_events(spark, rows)).first()
    assert (row.calls, row.paired_calls) == (41, 40)
    assert (row.p50_latency_ms, row.p95_latency_ms, row.max_latency_ms) == (20.0, 38.0, 40.0)


def test_risk_decisions(spark):
    rows = [_ev(1, tool="files", answer=" Yes ", inp='{"action": "delete", "path": "/x"}'),
            _ev(2, tool="notify", answer="confirm"), _ev(3, tool="notify", answer=" CONFIRM\n"),
            _ev(4, tool="files", answer=None), _ev(5, tool="unlisted", answer="y"),
            _ev(6, tool=None, answer="no"), _ev(7, tool="Read"), _ev(8, tool="files", inp='{"action": "Delete"}')]
    out = {r.event_id: (r.tool, r.risk, r.decision, r.reason, r.delete_flag)
           for r in T.tool_risk_decisions(_events(spark, rows), _policy(spark)).collect()}
    assert out == {
        1: ("files", "medium", "allow", None, True),
        2: ("notify", "high", "block", "User did not confirm high-risk operation", False),
        3: ("notify", "high", "allow", None, False),
        4: ("files", "medium", "block", "User denied medium-risk tool", False),
        5: ("unlisted", "unknown", "allow", None, False),
        6: ("unknown", "unknown", "block", "User denied unknown tool", False),
        7: ("Read", "exempt", "allow", None, False),
        8: ("files", "medium", "block", "User denied medium-risk tool", False)}


def test_audit_preview_lengths(spark):
    rows = [_ev(1, hook="PostToolUse", result="x" * 100), _ev(2, hook="PostToolUse", result="é" * 101),
            _ev(3, hook="PostToolUse", tool=None), _ev(4, inp='{"command": "rm -rf /"}'), _ev(5, hook="Stop")]
    out = {r.event_id: r for r in T.audit_log(_events(spark, rows)).collect()}
    assert out[1].result_preview == "x" * 100 and out[1].input is None
    assert out[2].result_preview == "é" * 100 + "..."
    assert (out[3].tool, out[3].result_preview) == ("unknown", "")
    assert (out[4].event, out[4].input, out[4].result_preview) == ("pre_tool_use", '{"command": "rm -rf /"}', None)
    assert 5 not in out


def test_decision_summary_counts_each_event_once(spark):
    rows = [_ev(1, tool="files", inp='{"action": "delete"}'), _ev(1, tool="files", inp='{"action": "delete"}'),
            _ev(2, tool="files", answer="yes")]
    out = {(r.tool, r.risk, r.decision): (r.requests, r.deletes_flagged)
           for r in T.tool_decision_summary(_events(spark, rows), _policy(spark)).collect()}
    assert out == {("files", "medium", "block"): (1, 1), ("files", "medium", "allow"): (1, 0)}


def test_tool_call_latency(spark):
    t0 = dt.datetime(2025, 6, 1, 12, 0, 0)
    rows = [  # made-up hook events: one paired call, one late post-only call, one pre-only call
        (1, "s1", 1, "PreToolUse", "Bash", "u1", None, None, None, t0, t0),
        (2, "s1", 2, "PostToolUse", "Bash", "u1", None, "ok", None, t0 + dt.timedelta(milliseconds=1500),
         t0 + dt.timedelta(seconds=2)),
        (2, "s1", 2, "PostToolUse", "Bash", "u1", None, "ok", None, t0 + dt.timedelta(milliseconds=1500),
         t0 + dt.timedelta(seconds=2)),
        (3, "s1", 3, "PostToolUse", "Bash", "u2", None, "ok", None, t0, t0 + dt.timedelta(hours=2)),
        (4, "s2", 1, "PreToolUse", "Read", "u3", None, None, None, t0, t0),
        (5, "s2", 2, "Stop", None, None, None, None, None, t0, t0),
    ]
    out = {r.tool: r for r in T.tool_call_latency(_events(spark, rows)).collect()}
    b = out["Bash"]
    assert (b.calls, b.paired_calls, b.pre_only, b.post_only, b.avg_latency_ms, b.max_latency_ms, b.late_events) == (
        2, 1, 0, 1, 1500.0, 1500.0, 1)
    r = out["Read"]
    assert (r.calls, r.paired_calls, r.pre_only, r.post_only, r.avg_latency_ms) == (1, 0, 1, 0, None)


def test_session_tool_latency_percentiles(spark):
    import math
    t0 = dt.datetime(2025, 6, 1)
    latencies = [5, 1, 9, 3, 7, 2, 8, 4, 6, 10, 30]  # made-up millisecond gaps
    rows = []
    for i, ms in enumerate(latencies):
        rows.append((2 * i, "s1", 2 * i, "PreToolUse", "Bash", f"u{i}", None, None, None, t0, t0))
        post = t0 + dt.timedelta(milliseconds=ms)
        rows.append((2 * i + 1, "s1", 2 * i + 1, "PostToolUse", "Bash", f"u{i}", None, "ok", None, post, post))
    rows.append((100, "s2", 1, "PreToolUse", "Read", "v1", None, None, None, t0, t0))
    out = {(r.session_id, r.tool): r for r in T.session_tool_latency(_events(spark, rows)).collect()}
    s1 = out[("s1", "Bash")]
    ordered = sorted(latencies)

    def nearest_rank(p):
        return float(ordered[max(0, math.ceil(p * len(ordered)) - 1)])
    assert (s1.calls, s1.paired_calls, s1.max_latency_ms) == (11, 11, 30.0)
    assert (s1.p50_latency_ms, s1.p95_latency_ms) == (nearest_rank(0.5), nearest_rank(0.95))
    s2 = out[("s2", "Read")]
    assert (s2.calls, s2.paired_calls, s2.p50_latency_ms) == (1, 0, None)
