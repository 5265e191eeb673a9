"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in alternation, ending
with the assistant. Which edits get there most cheaply is a shortest path through four states, found backwards from the
end of the conversation (the Viterbi algorithm).

Long conversations are cut into chunks that are solved side by side. Each chunk begins with a guess of the costs from
its end on. Where the next chunk turns out to lead to other costs, the chunk is solved again from those, until the two
solutions differ by a constant only; from there on they choose the same edits. The passes end when every chunk agrees
with the next. The edits are then traced forwards, for each state in which a chunk may begin, and joined up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.frames import stored

#: Turns that are solved as one chunk.
CHUNK = 1024
#: Costs of the edits. A turn that breaks off and stays costs CUT more.
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5

#: A turn's code is its role (system, user, assistant, other) times 3 plus 0 if sound, 1 if it breaks off, 2 if it must go.
ROLES = "sua"
CODES = "abcdefghijkl"

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. An inserted turn, or one with a
#: new role, leads to the state given here. NEW_ROLE is its role.
NEXT = (2, 2, 3, 2)
NEW_ROLE = ("user", "user", "assistant", "user")
#: The state after a turn that keeps its role, for each role and state; None where the role can't stand.
KEEP = ((1, None, None, None), (2, 2, None, 2), (None, None, 3, None), (None,) * 4)

Costs = tuple[int, ...]
#: Costs at the end of a conversation, where an unanswered turn still needs an answer.
END: Costs = (0, 2 * INSERT, INSERT, 0)
#: Costs that a chunk assumes before the next chunk's are known.
GUESS: Costs = (0, 0, 0, 0)
_VECTOR = "array<int>"


def _options(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as (letter, cost, state after it), in the order in which ties are settled."""
    role, fault = divmod(CODES.index(code), 3)
    yield "D", DELETE, state
    if fault < 2:
        if (kept := KEEP[role][state]) is not None:
            yield "K", CUT * fault, kept
        yield "R", REROLE + CUT * fault, NEXT[state]


OPTIONS = {code: [list(_options(code, state)) for state in range(4)] for code in CODES}


def _before(code: str, after: Costs) -> Costs:
    """The least cost from before a turn to the end, for each state."""
    none, system, user, answer = (min(cost + after[to] for _, cost, to in options) for options in OPTIONS[code])
    user, answer = min(user, INSERT + answer), min(answer, INSERT + user)
    return min(none, INSERT + user), min(system, INSERT + user), user, answer


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


def solve(codes: str, after: Costs, guess: Costs | None = None, guessed: Costs | None = None) -> Costs:
    """Relative costs at the start of a chunk, from those at its end.

    ``guessed`` is what an earlier pass found from ``guess``; it holds as soon as both ways differ by a constant only.
    """
    for code in reversed(codes):
        if guess is not None and _relative(after) == _relative(guess):
            return guessed
        after = _before(code, after)
        guess = guess and _before(code, guess)
    return _relative(after)


class Trace(NamedTuple):
    """Edits in order as (letter, role it gives, number of the turn it concerns or precedes), their cost, and the state after them."""

    edits: list[tuple[str, str | None, int]]
    cost: int
    state: int


def trace(codes: str, after: Costs, state: int, last: bool) -> Trace:
    """The cheapest edits of a chunk that begins in ``state``, the least in letter order among equally cheap ones."""
    costs = [after]
    for code in reversed(codes):
        costs.append(_before(code, costs[-1]))
    costs.reverse()
    edits, spent, at = [], 0, 0
    while at < len(codes) or last and costs[at][state]:
        options = [(letter, cost, to, 1) for letter, cost, to in OPTIONS[codes[at]][state]] if at < len(codes) else []
        options.append(("I", INSERT, NEXT[state], 0))
        letter, cost, to, step = min(o for o in options if o[1] + costs[at + o[3]][o[2]] == costs[at][state])
        edits.append((letter, NEW_ROLE[state] if letter in "IR" else None, at))
        spent, state, at = spent + cost, to, at + step
    return Trace(edits, spent, state)


def _solve_chunks(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``before``, solved (again) from the costs in ``next``; those without ``next`` stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for codes, after, before, following in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "before", "next")), strict=True):
                if following is not None:
                    before, after = solve(codes, tuple(following), after and tuple(after), before), following
                out.append((after, before))
            made = [pa.array(c, pa.list_(pa.int32())) for c in (zip(*out, strict=True) if out else ([], []))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "chunk", "codes", "last")), *made], names=["key", "chunk", "codes", "last", "after", "before"])

    return chunks.mapInArrow(run, f"key string, chunk long, codes string, last boolean, after {_VECTOR}, before {_VECTOR}")


def _agreed(chunks: DataFrame) -> DataFrame:
    """Chunks with the true relative costs ``after`` their last turn."""
    order = Window.partitionBy("key").orderBy("chunk")
    guess = F.when(F.col("last"), F.lit(list(END))).otherwise(F.lit(list(GUESS))).cast(_VECTOR)
    chunks = chunks.withColumn("last", F.lead("chunk").over(order).isNull())
    nothing = F.lit(None).cast(_VECTOR)
    solved = stored(_solve_chunks(chunks.select("*", nothing.alias("after"), nothing.alias("before"), guess.alias("next"))))
    while True:
        following = F.lead("before").over(order)
        differing = solved.withColumn("next", F.when(following != F.col("after"), following))
        if differing.filter("next IS NOT NULL").isEmpty():
            return solved
        solved = stored(_solve_chunks(differing))


_EDIT = "struct<edit: string, new_role: string, at: long>"


def _traced(chunks: DataFrame) -> DataFrame:
    """``edits`` and ``cost`` of each chunk, which begins in the state where the one before it ends."""
    kind = pa.struct([("edit", pa.string()), ("new_role", pa.string()), ("at", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, 0
        for batch in batches:
            edits, costs = [], []
            for key, codes, last, after in zip(*(batch.column(c).to_pylist() for c in ("key", "codes", "last", "after")), strict=True):
                found = trace(codes, tuple(after), state if key == own else 0, last)
                own, state = key, found.state
                edits.append([{"edit": e, "new_role": r, "at": at} for e, r, at in found.edits])
                costs.append(found.cost)
            made = [pa.array(edits, pa.list_(kind)), pa.array(costs, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("chunk"), *made], names=["key", "chunk", "edits", "cost"])

    ordered = chunks.repartition("key").sortWithinPartitions("key", "chunk")
    return ordered.mapInArrow(run, f"key string, chunk long, edits array<{_EDIT}>, cost long")


def _examined(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in the conversation, its first ``fault``, and its code."""
    order = Window.partitionBy("key").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumns(
        {
            "place": F.row_number().over(order).cast("long") - 1,
            "pair": F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1))),
            "last_turn": F.lag("turn").over(order),
        }
    )
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("place")) > 1
    blank, whole = F.col("text").rlike(r"^[\x20\x09-\x0D]*\z"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, "blank").when(seen, "duplicate").when(~whole, "truncated")
    role = F.expr(f"coalesce(nullif(locate(left(role, 1), '{ROLES}'), 0), 4) - 1")
    known = F.when(F.col("role") == "", 3).otherwise(role)
    severity = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    examined = placed.withColumn("fault", fault)
    return examined.withColumn("code", F.substring(F.lit(CODES), known * 3 + severity + 1, F.lit(1)))


class Repair(NamedTuple):
    """``reports`` has one row per conversation; ``turns`` one per edit, with the role and text that result."""

    reports: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    chunk: int = CHUNK,
) -> Repair:
    """Find faults in conversations, and the cheapest edits that make them sound.

    A turn's first fault counts: it is blank, repeats the role and text of an earlier turn, or breaks off without a
    final ``.``, ``!`` or ``?``. Blank and repeated turns are deleted. The edits are K (keep), R (a new role), D
    (delete) and I (insert an empty turn). Roles are told by their first letter; one that is not s, u or a can't stay.

    ``reports`` has ``gaps``, the numbers missing between the lowest and highest turn, ``blank``, ``duplicate`` and
    ``truncated``, turns with that fault, ``illegal``, neighbouring turns whose roles may not follow each other,
    ``cost``, and ``audit``, the letters of the edits. ``conversations`` lists further ids, which may have no turns.
    ``turns`` has the id, ``place`` and ``step``, which order the edits, ``edit``, ``role`` and ``text``.

    Turns are taken by number, null first, and those of one number by role and text. Null roles and texts count as
    empty. Rows without an id form one conversation.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(id).cast("string")), F.lit("")).alias("key")
    rows = turns.select(key, F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = stored(_examined(rows))
    codes = F.sort_array(F.collect_list(F.struct("place", "code")))["code"]
    chunks = rows.groupBy("key", F.expr(f"place div {chunk}").alias("chunk")).agg(F.array_join(codes, "").alias("codes"))
    edits = stored(_traced(_agreed(chunks)))

    new_number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))
    found = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_number), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == x, F.lit(False))).alias(x) for x in ("blank", "duplicate", "truncated")),
        F.count_if(F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).alias("illegal"),
    )
    letters = F.array_join(F.col("edits.edit"), "").alias("audit")
    audits = edits.select("key", "chunk", "cost", letters).groupBy("key").agg(
        F.sum("cost").alias("cost"), F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit")
    )
    ids = rows.select("key", "id")
    if conversations is not None:
        ids = ids.union(conversations.select(key, id))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    reports = ids.distinct().join(found, "key", "left").join(audits, "key", "left").fillna(0, counts).fillna("", ["audit"])
    reports = reports.select(F.col("id").alias(id), *counts, "audit")

    steps = edits.select("key", "chunk", F.posexplode("edits").alias("step", "e"))
    steps = steps.select("key", (F.col("chunk") * chunk + F.col("e.at")).alias("place"), "step", "e.edit", "e.new_role")
    given = rows.select("key", "place", "role", "text")
    inserted = F.col("edit") == "I"
    repaired = steps.join(given, ["key", "place"], "left").join(ids.distinct(), "key").select(
        F.col("id").alias(id),
        "place",
        "step",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    return Repair(reports, repaired)
