"""Batch calls to a caller-supplied language model.

The caller passes ``client_factory``: a picklable zero-argument callable
returning a client with

    ask(messages, model, system_prompt) -> reply

where ``messages`` is the conversation so far as ``[{"role": "user" |
"assistant", "text": str}, ...]`` and ``reply`` has ``text_blocks`` (list of
str), ``duration_ms`` and ``cost_usd``. Credentials live inside the factory
and never enter a column or a log line.

A client that remembers conversations itself also has

    converse(model, system_prompt) -> conversation

where ``conversation.ask(text) -> reply`` continues the conversation, and a
question that fails leaves it as it was. Dialogues then send each question
alone. Without ``converse`` they send all earlier turns with every question,
which grows with the square of a session's length.

Model calls cost money and are not repeatable, so callers write the result
to a table before reading it more than once (see :mod:`tillroll.plans`).
Spark keeps only the output of a successful task attempt, so a retried task
does not add rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.files import read_file, write_file

TEXT_RESULT_SCHEMA = ("request_id string, response string, duration_ms bigint, cost_usd double, "
                      "error string, error_type string")
DIALOGUE_SCHEMA = "session_id string, turn bigint, question string, answer string, error string"


def _error_text(exc: BaseException) -> str:
    return str(exc) or type(exc).__name__


def generate_text(prompts: DataFrame, client_factory: Callable[[], object], model: str,
                  system_prompt: str | None = None, id_col: str = "request_id",
                  prompt_col: str = "prompt", parallel_calls: int = 32) -> DataFrame:
    """Send each prompt row to the model once; one result row per input row.

    Prompts are dealt over ``parallel_calls`` tasks, each with one client:
    they are few bytes but long waits, so their size must not decide how many
    tasks there are. A failed call gives ``response`` NULL with the error text
    and kind.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for rid, prompt in zip(pdf[id_col], pdf[prompt_col]):
                try:
                    reply = client.ask([{"role": "user", "text": prompt}], model=model,
                                       system_prompt=system_prompt)
                    out.append((rid, "".join(t for t in reply.text_blocks if t is not None),
                                reply.duration_ms, reply.cost_usd, None, None))
                except Exception as exc:
                    out.append((rid, None, None, None, _error_text(exc), type(exc).__name__))
            yield pd.DataFrame(out, columns=["request_id", "response", "duration_ms", "cost_usd",
                                             "error", "error_type"]).astype(
                {"duration_ms": "Int64", "cost_usd": "float64"})

    return prompts.select(id_col, prompt_col).repartition(parallel_calls, id_col).mapInPandas(run, TEXT_RESULT_SCHEMA)


class _Conversation:
    """A conversation with a client that must be told all earlier turns."""

    def __init__(self, client: object, model: str, system_prompt: str | None):
        self.client, self.model, self.system_prompt = client, model, system_prompt
        self.history: list[dict] = []

    def ask(self, text: str) -> object:
        asked = [*self.history, {"role": "user", "text": text}]
        reply = self.client.ask(asked, model=self.model, system_prompt=self.system_prompt)
        answer = "".join(t for t in reply.text_blocks if t is not None)
        self.history += [asked[-1], {"role": "assistant", "text": answer}]
        return reply


def generate_dialogues(questions: DataFrame, client_factory: Callable[[], object], model: str,
                       system_prompt: str | None = None, parallel_calls: int = 32) -> DataFrame:
    """Replay each session's questions in turn order through one conversation.

    ``questions`` has ``session_id``, ``turn`` and ``question``. Sessions are
    dealt over ``parallel_calls`` tasks; inside a session each
    question is sent after the previous answer returns, so later answers see
    earlier turns. A failed turn is recorded and the session goes on. Tasks
    read their sessions in pieces, so a long one is never held whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = conversation = None
        for pdf in batches:
            out = []
            for sid, turn, q in zip(pdf["session_id"], pdf["turn"], pdf["question"]):
                if conversation is None or sid != session:
                    session, client = sid, client_factory()
                    conversation = (client.converse(model, system_prompt) if hasattr(client, "converse")
                                    else _Conversation(client, model, system_prompt))
                try:
                    reply = conversation.ask(q)
                    out.append((sid, int(turn), q, "".join(t for t in reply.text_blocks if t is not None), None))
                except Exception as exc:
                    out.append((sid, int(turn), q, None, _error_text(exc)))
            yield pd.DataFrame(out, columns=["session_id", "turn", "question", "answer", "error"])

    return (questions.select("session_id", F.col("turn").cast("long"), "question")
            .repartition(parallel_calls, "session_id").sortWithinPartitions("session_id", "turn")
            .mapInPandas(run, DIALOGUE_SCHEMA))


def ask_once(requests: DataFrame, client_factory: Callable[[], object], model: str, answers: str,
             system_prompt: str | None = None, parallel_calls: int = 32) -> DataFrame:
    """``requests`` with ``response`` and ``error``, sending no prompt whose answer is saved in ``answers``.

    ``requests`` has ``request_id`` and ``prompt``; a NULL prompt isn't sent.
    ``answers`` is a folder shared by all tasks. Each answer is saved there as a
    file of its own as soon as it comes, so neither a repeated task nor a later
    run after a crash pays for it again. Failed calls aren't saved.
    """
    names = requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for rows in batches:
            out = []
            for request, prompt in zip(rows["request_id"], rows["prompt"]):
                response = error = None
                if prompt is not None:
                    name = hashlib.sha256(json.dumps([request, prompt]).encode()).hexdigest()
                    saved = read_file(answers, name)
                    try:
                        if saved is None:
                            reply = client.ask([{"role": "user", "text": prompt}], model=model, system_prompt=system_prompt)
                            saved = "".join(t for t in reply.text_blocks if t is not None).encode()
                            write_file(answers, name, saved)
                        response = saved.decode()
                    except Exception as exc:
                        error = _error_text(exc)
                out.append((response, error))
            yield rows.assign(response=[r for r, _ in out], error=[e for _, e in out])[[*names, "response", "error"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema)
    return requests.repartition(parallel_calls, "request_id").mapInPandas(run, f"{schema}, response string, error string")
