"""Model-call plumbing with a deterministic made-up client, including failures."""

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tillroll.operators import inference as I

# Python workers cannot import this test module, so its client travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Reply:
    text_blocks: list
    duration_ms: int
    cost_usd: float


class EchoClient:
    def ask(self, messages, model, system_prompt=None):
        last = messages[-1]["text"]
        if last.startswith("FAIL"):
            raise ValueError("refused")
        return Reply([f"{model}:", f"{len(messages)}:", last.upper()], 5, 0.25)


def make_client():
    return EchoClient()


def test_generate_text_rows_and_errors(spark):
    prompts = spark.createDataFrame([("r1", "hi"), ("r2", "FAIL now"), ("r3", "")], "request_id string, prompt string")
    out = {r.request_id: r for r in I.generate_text(prompts, make_client, "m").collect()}
    assert (out["r1"].response, out["r1"].duration_ms, out["r1"].cost_usd, out["r1"].error) == ("m:1:HI", 5, 0.25, None)
    assert (out["r2"].response, out["r2"].error, out["r2"].error_type) == (None, "refused", "ValueError")
    assert out["r3"].response == "m:1:"


def test_calls_are_spread_over_the_tasks_asked_for(spark):
    prompts = spark.range(300).selectExpr("cast(id as string) request_id", "'hi' prompt")
    out = I.generate_text(prompts, make_client, "m", parallel_calls=8).withColumn("task", F.spark_partition_id())
    assert out.count() == 300 and out.select("task").distinct().count() == 8
    asked = prompts.selectExpr("request_id session_id", "1L turn", "prompt question")
    out = I.generate_dialogues(asked, make_client, "m", parallel_calls=8).withColumn("task", F.spark_partition_id())
    assert out.count() == 300 and out.select("task").distinct().count() == 8


def test_dialogues_keep_history_and_survive_failures(spark):
    q = spark.createDataFrame([("s1", 2, "second"), ("s1", 1, "first"), ("s1", 3, "FAIL"), ("s1", 4, "fourth"),
                               ("s2", 1, "only")], "session_id string, turn long, question string")
    out = {(r.session_id, r.turn): r for r in I.generate_dialogues(q, make_client, "m").collect()}
    assert out[("s1", 1)].answer == "m:1:FIRST"
    assert out[("s1", 2)].answer == "m:3:SECOND"
    assert (out[("s1", 3)].answer, out[("s1", 3)].error) == (None, "refused")
    assert out[("s1", 4)].answer == "m:5:FOURTH"
    assert out[("s2", 1)].answer == "m:1:ONLY"


class RememberingClient:
    """Made up for the test: keeps the conversation itself and counts what it is sent."""

    def ask(self, messages, model, system_prompt=None):
        raise AssertionError("earlier turns were sent again")

    def converse(self, model, system_prompt=None):
        self.model, self.asked, self.sent = model, [], 0
        outer = self

        class Conversation:
            def ask(self, text):
                outer.sent += len(text)
                if text.startswith("FAIL"):
                    raise ValueError("refused")
                outer.asked.append(text)
                return Reply([f"{outer.model}:{outer.asked[0]}:{len(outer.asked)}:", str(outer.sent)], 5, 0.25)

        return Conversation()


def test_long_dialogues_send_each_question_once(spark):
    # more turns than one batch of rows holds, so the conversation goes on from batch to batch
    turns = spark.range(25_000).selectExpr("if(id % 5 = 0, 'b', 'a') session_id", "id turn",
                                           "if(id = 7, 'FAIL', lpad(id, 5, '0')) question")
    out = I.generate_dialogues(turns, RememberingClient, "m")
    last = {r.session_id: r.answer for r in out.where("turn >= 24995").groupBy("session_id").agg(F.max_by("answer", "turn").alias("answer")).collect()}
    assert last == {"a": f"m:00001:19999:{5 * 19_999 + 4}", "b": f"m:00000:5000:{5 * 5000}"}
    assert [tuple(r) for r in out.where("error is not null").collect()] == [("a", 7, "FAIL", None, "refused")]
