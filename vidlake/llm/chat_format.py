"""Conversations rebuilt from logs of events and rendered as training text.

Events are partitioned by conversation, sorted by sequence number and folded
into final messages, one event at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.sources.shipping import ship_package

START, END = "<|start|>", "<|end|>"

# Strings that this or other common templates read as control marks, in three
# parts: first character, backslashes put in by escaping, and the rest.
_CONTROL = re.compile(r"([<\[])(\\*)(\|\w+\|>|/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\|\w+\|>|/?s>|/?INST\])")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(messages: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of it that the loss covers."""
    parts: list[str] = []
    spans: list[tuple[int, int]] = []
    at = 0
    for role, text in messages:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    role_marks = re.compile(r"\\(.)")
    return [(role_marks.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
            for role, text in _TURN.findall(formatted)]


def fold(messages: list[list], kind: str, turn: Any, role: str | None, text: str | None) -> None:
    """Apply one event to the messages, lists of turn, role and pieces of text.

    ``message`` opens a message; ``delta`` adds text to the last message of its
    turn; ``edit`` replaces its text and ``regenerate`` empties it, and both
    drop the messages after it, which answered the old text.  An event for a
    turn without a message opens one.
    """
    if kind == "message":
        messages.append([turn, role or "", [text or ""]])
        return
    at = next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == turn), None)
    if at is None:
        messages.append([turn, role or "", [text or ""]])
    elif kind == "delta":
        messages[at][2].append(text or "")
    elif kind in ("edit", "regenerate"):
        messages[at][2] = [text or ""]
        del messages[at + 1:]
    else:
        raise ValueError(f"unknown kind of event: {kind!r}")


def events_of_turns(conversations: DataFrame) -> DataFrame:
    """Read a table of finished turns (``conv_id, turn, role, text``) as a log of messages."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``events`` has ``conv_id, seq, kind, turn, role, text``; other columns are
    ignored.  Events apply in the order of ``seq`` (null first), then of turn,
    role and text.  Null roles and texts count as empty; a null ``conv_id`` is
    a conversation of its own.  Spans are ``start`` and ``end`` (exclusive) in
    code points and cover the assistant's texts.  A task holds one
    conversation at a time.
    """
    ship_package(events.sparkSession)
    schema = T.StructType([
        T.StructField("conv_id", events.schema["conv_id"].dataType), T.StructField("formatted", T.StringType()),
        T.StructField("loss_spans", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        done: list[dict] = []
        chars = 0
        current, messages = None, []

        def finish() -> int:
            text, spans = render([(role, "".join(parts)) for _, role, parts in messages])
            done.append({"conv_id": current, "formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            return len(text)

        for batch in batches:
            for conversation, kind, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if messages and conversation != current:
                    chars += finish()
                    messages = []
                    if chars > 1 << 23:
                        yield pa.RecordBatch.from_pylist(done, schema=arrow)
                        done, chars = [], 0
                current = conversation
                fold(messages, kind, turn, role, text)
        if messages:
            finish()
        yield pa.RecordBatch.from_pylist(done, schema=arrow)

    return (
        events.repartition("conv_id")
        .sortWithinPartitions("conv_id", "seq", "turn", "role", "text")
        .select("conv_id", "kind", "turn", "role", "text")
        .mapInArrow(rebuild, schema)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from formatted conversations.

    Columns: ``conv_id, n_turns, turns_sha256`` (role and text of each turn,
    each followed by a newline), ``loss_chars, loss_sha256`` (the unescaped
    text under the loss spans) and ``formatted_chars``.
    """
    ship_package(formatted.sparkSession)

    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, covered in zip(texts, spans, strict=True):
            turns = read_back(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in covered)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", F.pandas_udf(digest, schema)("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")
