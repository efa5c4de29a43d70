"""Folds over made-up recorded conversations, checked against plain Python."""

import random

from tillroll.operators import transcripts as TR

SCHEMA = ("message_id bigint, session_id string, request_id string, seq bigint, kind string, "
          "blocks array<struct<kind:string,text:string,tool_name:string,tool_use_id:string,"
          "input_json:string,is_error:boolean>>, duration_ms bigint, num_turns bigint, cost_usd double, "
          "is_error boolean")


def _b(kind, text=None, tool=None, inp=None):
    return (kind, text, tool, None, inp, None)


def _conversations(n_sessions=6, seed=5):
    rnd = random.Random(seed)
    rows, mid = [], 0
    for s in range(n_sessions):
        seq = 0
        length = 400 if s == 0 else rnd.randint(3, 30)  # one long session
        req = None
        for _ in range(length):
            seq += rnd.randint(1, 3)
            mid += 1
            kind = rnd.choice(["user", "assistant", "assistant", "result", "system", "stream_event"])
            if kind == "user" or req is None:
                req = f"r{s}-{seq}"
            blocks = []
            if kind == "user":
                blocks = rnd.choice([[_b("text", f"q{mid}")], [_b("tool_result", "ok")],
                                     [_b("text", f"q{mid}a"), _b("text", None), _b("text", "b")]])
            elif kind == "assistant":
                blocks = [rnd.choice([_b("text", f"a{mid} "), _b("thinking", "hmm"),
                                      _b("tool_use", None, f"T{mid % 4}", f'{{"n": {mid}}}')])
                          for _ in range(rnd.randint(0, 3))]
            res = (rnd.randint(1, 99), rnd.randint(1, 5), rnd.random(), rnd.random() < 0.2) if kind == "result" \
                else (None, None, None, None)
            rows.append((mid, f"s{s}", req, seq, kind, blocks, res[0], res[1], res[2], res[3]))
    rnd.shuffle(rows)
    return rows


def _text(blocks):
    return "".join(b[1] for b in blocks if b[0] == "text" and b[1] is not None)


def test_turn_pairs_equal_plain_python(spark):
    rows = _conversations()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.session_id, r.turn): (r.question, r.response) for r in TR.turn_pairs(df, partitions=7).collect()}
    want = {}
    by_session = {}
    for r in sorted(rows, key=lambda r: (r[1], r[3])):
        by_session.setdefault(r[1], []).append(r)
    for sid, msgs in by_session.items():
        turn = 0
        for m in msgs:
            if m[4] == "user" and any(b[0] == "text" for b in m[5]):
                turn += 1
                want[(sid, turn)] = [_text(m[5]), ""]
            elif m[4] == "assistant" and turn > 0:
                want[(sid, turn)][1] += _text(m[5])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_request_folds_equal_plain_python(spark):
    rows = _conversations(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.request_id: r for r in TR.request_digest(df).collect()}
    reqs = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        reqs.setdefault(r[2], []).append(r)
    assert set(got) == set(reqs)
    for rid, msgs in reqs.items():
        g = got[rid]
        assert g.response == "".join(_text(m[5]) for m in msgs if m[4] == "assistant")
        results = [m for m in msgs if m[4] == "result"]
        last = results[-1] if results else None
        assert (g.duration_ms, g.num_turns) == ((last[6], last[7]) if last else (None, None))
        assert g.error_type == ("ResultError" if any(m[9] for m in results) else None)
        tools = [b for m in msgs if m[4] == "assistant" for b in m[5] if b[0] == "tool_use"]
        assert (g.last_tool_name, g.last_tool_input) == ((tools[-1][2], tools[-1][4]) if tools else (None, None))


def test_message_type_counts(spark):
    rows = _conversations(seed=2)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.session_id: r.asDict() for r in TR.message_type_counts(df).collect()}
    for sid in got:
        msgs = [r for r in rows if r[1] == sid]
        assert got[sid]["user_messages"] == sum(m[4] == "user" for m in msgs)
        assert got[sid]["result_messages"] == sum(m[4] == "result" for m in msgs)
        assert got[sid]["tool_use_blocks"] == sum(b[0] == "tool_use" for m in msgs if m[4] == "assistant"
                                                  for b in m[5])
        assert got[sid]["tool_result_blocks"] == 0


def test_empty_message_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert TR.turn_pairs(empty).count() == 0
    assert TR.request_digest(empty).count() == 0
    assert TR.message_type_counts(empty).count() == 0
