"""Repair of role order against an exhaustive search over edits."""

import heapq
import random
import re

import pytest

from furrow.llm.turn_repair import END, GUESS, repair_conversations, solve

BLANKS = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.rstrip(BLANKS)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """The first sound result of a search by cost, then by audit: (cost, audit, repaired turns)."""
    found = faults(rows)
    todo, done = [(0, "", 0, "", ())], set()
    while todo:
        cost, audit, at, roles, out = heapq.heappop(todo)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        new = [("user", "u"), ("assistant", "a")]
        for role, letter in new:
            heapq.heappush(todo, (cost + 5, audit + "I", at, roles + letter, (*out, (role, ""))))
        if at == len(rows):
            continue
        heapq.heappush(todo, (cost + 2, audit + "D", at + 1, roles, out))
        if found[at] in (None, "truncated"):
            role, text = rows[at]
            more = 5 * (found[at] == "truncated")
            if role:
                heapq.heappush(todo, (cost + more, audit + "K", at + 1, roles + role[0], (*out, (role, text))))
            for other, letter in new:
                heapq.heappush(todo, (cost + 1 + more, audit + "R", at + 1, roles + letter, (*out, (other, text))))


@pytest.mark.parametrize("chunk", [1024, 3, 1])
def test_repairs_equal_exhaustive_search(spark, chunk):
    # Made-up turns with every kind of fault.
    rng = random.Random(4)
    texts = ["one.", "two!", "three? ", "cut off", "", " \n", "four.\t", "é.", "five.", "six.", "seven.", "eight."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    chats = {c: [(rng.choice(roles), rng.choice(texts) + "." * rng.randint(0, 9) * (c % 2)) for _ in range(rng.randint(0, 9))] for c in range(150)}
    rows = [(c, t * 2, *r) for c, own in chats.items() for t, r in enumerate(own)]
    rows += [(None, 5, "user", "a."), (None, None, None, None), (900, None, "assistant", "b."), (900, None, "assistant", "b.")]
    chats |= {None: [("", ""), ("user", "a.")], 900: [("assistant", "b.")] * 2, 901: []}
    ids = spark.createDataFrame([(c,) for c in (*range(150), 901)], "conv_id long")
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ids, chunk=chunk)
    repaired = {c: [] for c in chats}
    for r in got.turns.orderBy("place", "step").collect():
        if r.edit != "D":
            repaired[r.conv_id].append((r.role, r.text))
    reports = {r.conv_id: r for r in got.reports.collect()}
    assert reports.keys() == chats.keys()
    for c, own in chats.items():
        r, found = reports[c], faults(own)
        cost, audit, out = cheapest(own)
        assert (r.cost, r.audit, tuple(repaired[c])) == (cost, audit, out)
        assert [r.blank, r.duplicate, r.truncated] == [found.count(x) for x in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:], strict=False)]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.gaps == (max(len(own) - 1, 0) if c not in (None, 900) else 0)


def test_a_corrected_guess_gives_the_costs_of_a_whole_pass():
    rng = random.Random(6)
    for _ in range(300):
        codes = "".join(rng.choices("abcdefghijkl", k=rng.randint(1, 40)))
        assert solve(codes, END, GUESS, solve(codes, GUESS)) == solve(codes, END)


def test_an_empty_table(spark):
    got = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert got.reports.count() == got.turns.count() == 0
