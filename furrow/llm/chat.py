"""Format conversations with any chat template, and find each turn in the result.

A template is a black box that renders a list of messages. It is given ever longer beginnings of a conversation; what
a turn adds to the output is that turn's span. A template that changes earlier output when a turn is added is
detected, because the loss mask of such an output would be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.frames import add_columns

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

#: Control strings of :func:`marked_turns`.
TURN, AFTER_ROLE, END = "###", ": ", "</turn>"
#: Stands in for a turn's text to find out where the template puts it. It is made of private characters.
PROBE = "\ue000\uf8ff\ue000"


def marked_turns(messages: list[Message]) -> str:
    """Each turn as ``### role: text</turn>`` on a line of its own."""
    return "".join([f"{TURN} {role}{AFTER_ROLE}{text}{END}\n" for role, text in messages])


def escape(text: str, *controls: str) -> str:
    """Put a backslash after the first character of each control string in ``text``, and double its backslashes."""
    return re.sub("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)]), r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(formatted: str) -> list[Message]:
    """The messages of a text that :func:`marked_turns` made of escaped ones."""
    turns = []
    for turn in formatted.split(f"{END}\n")[:-1]:
        role, _, text = turn[len(TURN) + 1 :].partition(AFTER_ROLE)
        turns.append((unescape(role), unescape(text)))
    return turns


def locate_turns(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int]], int | None]:
    """The rendered messages, the span that each adds, and the first turn that changes earlier output, if any."""
    spans, before, rewriting = [], template([]), None
    for n in range(1, len(messages) + 1):
        after = template(messages[:n])
        if after.startswith(before):
            spans.append((len(before), len(after)))
        else:
            same = next((i for i, (a, b) in enumerate(zip(before, after, strict=False)) if a != b), min(len(before), len(after)))
            spans.append((same, len(after)))
            rewriting = n - 1 if rewriting is None else rewriting
        before = after
    return before, spans, rewriting


_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    learned: str = "assistant",
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One formatted text per conversation, with the spans whose loss counts in training.

    Returns the id, ``formatted``, ``loss`` (spans of the texts of role ``learned``, as code points with the end left
    out) and ``rewriting_turn``, the first turn at which the template changed what it had rendered before, else null.
    A conversation with a rewriting turn has no loss spans, nor has a text that the template changes. Control strings inside roles and texts are escaped. Null
    roles and texts count as empty; rows of one turn number stand in order of role and text, null numbers first. Rows
    without an id form one conversation.
    """
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = turns.select(F.col(id).alias("id"), message.alias("message"))
    whole = whole.groupBy("id").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def render(column: pa.Array) -> list[pa.Array]:
        texts, losses, rewrites = [], [], []
        for messages in column:
            raw = [(m["role"], m["text"]) for m in messages.as_py()]
            safe = [(escape(r, TURN, END, AFTER_ROLE), escape(t, TURN, END)) for r, t in raw]
            out, spans, rewriting = locate_turns(safe, template)
            loss = []
            for k, (start, _) in enumerate(spans):
                name, content = safe[k]
                if raw[k][0] == learned and content and rewriting is None:
                    at = template([*safe[:k], (name, PROBE)]).find(PROBE, start)
                    if at >= 0 and out.startswith(content, at):
                        loss.append({"start": at, "end": at + len(content)})
            texts.append(out)
            losses.append(loss)
            rewrites.append(rewriting)
        return [pa.array(texts, pa.string()), pa.array(losses, _ARROW_SPAN), pa.array(rewrites, pa.int32())]

    fields = [T.StructField("formatted", T.StringType()), T.StructField("loss", _SPAN), T.StructField("rewriting_turn", T.IntegerType())]
    return add_columns(whole, ["messages"], render, fields).drop("messages").withColumnRenamed("id", id)


def with_read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, the messages read back from it, and ``learned``, its text under the loss mask."""

    def read(texts: pa.Array, losses: pa.Array) -> list[pa.Array]:
        turns, learned = [], []
        for text, loss in zip(texts.to_pylist(), losses.to_pylist(), strict=True):
            turns.append([{"role": r, "text": t} for r, t in read_turns(text)])
            learned.append("".join([unescape(text[s["start"] : s["end"]]) for s in loss]))
        return [pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.string())]

    message = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    fields = [T.StructField("turns", T.ArrayType(message)), T.StructField("learned", T.StringType())]
    return add_columns(formatted, ["formatted", "loss"], read, fields)
