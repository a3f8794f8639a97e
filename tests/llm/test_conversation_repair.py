"""Conversation repair against a plain row-by-row solution. All turns are made up for these tests."""

import collections
import hashlib
import itertools
import random

import pytest

from mdlake.llm import conversation_repair
from mdlake.llm.conversation_repair import cheapest_edits, repair_conversations

NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def _plain_edits(initials, faults):
    """Cheapest cost and least letters, one row after the other, for every role written last."""

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                best[NEXT[state]] = min(best.get(NEXT[state], (cost + 3, letters + "I")), (cost + 3, letters + "I"))
        return best

    best = with_inserts({0: (0, "")})
    for initial, fault in zip(initials, faults):
        found = collections.defaultdict(list)
        for state, (cost, letters) in best.items():
            found[state].append((cost + 4, letters + "D"))
            if fault in "bd":
                continue
            extra = 3 * (fault == "t")
            found[NEXT[state]].append((cost + 3 + extra, letters + "R"))
            if initial == "s" and state == 0:
                found[1].append((cost + extra, letters + "K"))
            if initial == " sua"[NEXT[state]]:
                found[NEXT[state]].append((cost + extra, letters + "K"))
        best = with_inserts({state: min(ways) for state, ways in found.items()})
    return min(best[end] for end in (0, 3) if end in best)


def test_search_from_both_ends_finds_the_cheapest_and_least_edits():
    rng = random.Random(3)
    cases = [("".join(roles), "".join(rng.choice("..tbd") for _ in roles)) for n in range(5) for roles in itertools.product("suax", repeat=n)]
    cases += [("".join(rng.choice("suaua") for _ in range(n)), "".join(rng.choice("....tbd") for _ in range(n))) for n in range(5, 60)]
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == _plain_edits(initials, faults), (initials, faults)


def _plain(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    turns = [turn for turn, _, _ in rows if turn is not None]
    seen, faults = set(), ""
    for _, role, text in rows:
        shown = "".join(c for c in text if c not in " \t\n\x0b\f\r")
        faults += "b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "."
        seen.add((role, text))
    initials = "".join(role[:1] if role[:1] in ("s", "u", "a") else "x" for _, role, _ in rows)
    cost, audit = _plain_edits(initials, faults)
    state, lines, left = 0, [], iter(rows)
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            state = 1 if letter == "K" and role[0] == "s" else NEXT[state]
            lines.append((role if letter == "K" else {2: "user", 3: "assistant"}[state]) + ":" + text)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("segment", [256, 3])
def test_conversations_equal_the_plain_solution(spark, monkeypatch, segment):
    """With segments of three rows nearly every conversation is put together from several."""
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    if segment == 3:  # the cut happens in the workers, which import the module anew
        monkeypatch.setattr(conversation_repair, "_segments", _with_segment(conversation_repair._segments, segment))
    rng = random.Random(segment)
    texts = ["Yes.", "No!", "Why?  \n", "", " \t", "and then", "漢字.", "Is it so? it is"]
    conversations = {c: [(t if rng.random() < 0.9 else None, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts) if rng.random() < 0.5 else f"{t}.")
                         for t in sorted(rng.sample(range(99), rng.randint(1, 12)))] for c in range(60)}
    conversations[60] = [(t, "user" if t % 2 else "assistant", f"line {t}.") for t in range(700)]
    rows = [(c, *row, "other") for c, found in conversations.items() for row in found]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(df.coalesce(1)).collect()}
    assert got == {c: _plain(found) for c, found in conversations.items()}


def _with_segment(cut, size):
    def run(batches):
        cut.__globals__["SEGMENT"] = size
        yield from cut(batches)

    return run


def test_nulls_and_conversations_without_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi.")], schema)
    ids = spark.createDataFrame([(None,), (7,), (7,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(rows, ids).collect()}
    assert set(got) == {None, 7}
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (got[None].blank, got[None].audit, got[None].cost) == (1, "DKI", 7)
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
