"""The streaming audit equals the batch rules and survives a restart."""

import os

from pyspark.sql import functions as F

from tillroll.operators import tools as T
from tillroll.sources.tables import TableStore
from tillroll.streaming.tool_audit import run_tool_audit, start_tool_audit
from tillroll.streaming.tool_usage import start_tool_usage


def test_stream_equals_batch_and_restarts_cleanly(spark, odd_dir, scratch):
    store = TableStore(spark, odd_dir)
    events, policy = store.read("tool_events"), store.read("tool_policy")
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    ordered = events.orderBy("received_at", "event_id")
    cut = events.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = ordered.filter(F.col("received_at") <= cut)
    first.write.parquet(landing + "/d=1")
    run_tool_audit(spark, landing, policy, sink, ckpt)
    # a second delivery repeats some first-delivery copies and brings the rest
    ordered.filter(F.col("received_at") > cut).unionByName(first.limit(5)).write.parquet(landing + "/d=2")
    run_tool_audit(spark, landing, policy, sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("event_id").distinct().count()

    batch = T.audit_log(events).join(
        T.screen_commands(events).select("event_id", F.col("decision").alias("screen_decision"),
                                         F.col("reason").alias("screen_reason")), "event_id", "left").join(
        T.tool_risk_decisions(events, policy).select("event_id", "risk", "decision", "reason"), "event_id", "left")
    cols = out.columns
    got = sorted(tuple(r) for r in out.select(*cols).collect())
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert len(got) == len(want) and got == want


def test_bounded_dedup_horizon_drops_copies_and_keeps_late_events(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2025, 6, 1)
    schema = ("event_id bigint, session_id string, seq bigint, hook_event_name string, tool_name string, "
              "tool_use_id string, tool_input string, tool_result string, user_response string, "
              "event_time timestamp, received_at timestamp")
    policy = spark.createDataFrame([("Bash", "low")], "tool_name string, risk string")

    def ev(i, received, happened=None):  # made-up hook events
        return (i, "s", i, "PreToolUse", "Bash", f"u{i}", '{"command": "ls"}', None, None,
                happened or received, received)
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    spark.createDataFrame([ev(1, t0), ev(2, t0 + dt.timedelta(minutes=1))], schema).write.parquet(landing + "/batch=a")
    run_tool_audit(spark, landing, policy, sink, ckpt, dedup_horizon="1 hour")
    # a copy of event 2 within the horizon, and an event that happened days before it arrived
    spark.createDataFrame([ev(2, t0 + dt.timedelta(minutes=1)),
                           ev(3, t0 + dt.timedelta(minutes=5), t0 - dt.timedelta(days=3))], schema) \
        .write.parquet(landing + "/batch=b")
    out = run_tool_audit(spark, landing, policy, sink, ckpt, dedup_horizon="1 hour")
    assert sorted(r.event_id for r in out.collect()) == [1, 2, 3]


def _state_metrics(query):
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["customMetrics"]


def test_usage_keeps_seen_ids_on_disk(spark, odd_dir, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    TableStore(spark, odd_dir).read("tool_events").write.parquet(scratch + "/in")
    assert any("rocksdb" in m for m in _state_metrics(start_tool_usage(spark, scratch + "/in", scratch + "/out")))
    assert spark.conf.get(provider) == before


def test_audit_keeps_seen_ids_on_disk(spark, odd_dir, scratch):
    store = TableStore(spark, odd_dir)
    store.read("tool_events").write.parquet(scratch + "/in")
    query = start_tool_audit(spark, scratch + "/in", store.read("tool_policy"), scratch + "/out", scratch + "/ckpt")
    assert any("rocksdb" in m for m in _state_metrics(query))
