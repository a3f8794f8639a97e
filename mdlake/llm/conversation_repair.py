"""Conversations repaired so that an optional system turn is followed by user and assistant turns in alternation.

Rows with a fault are found first: blank ones, ones that repeat an earlier row of the conversation, and ones whose text
breaks off before a closing mark. Then the cheapest edits are sought that give a legal order of roles. A node of the
search is a number of rows read and the role written last; edges keep, delete or re-role the next row or insert an empty
turn. Two searches run towards each other, from the start and from the legal ends, and all crossings of least cost are compared.

A conversation may hold any share of all rows. The rows are sorted in ranges over the cluster and cut into segments of
bounded length. Each segment is solved where it lies, a long conversation's for every state that it can begin and
end in, and only costs and edits of one letter a row are put together. The digest of a repaired conversation
reads its rows once, in order, batch by batch.

Defined cases: a null role or text counts as one space; rows with a null turn come first, rows of equal turns follow each other as
given; rows with a null ``conv_id`` are one conversation; a role other than those that begin with s, u or a cannot be kept; other
columns are ignored; an empty table gives no rows, or one without edits for each id asked for.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.sources.staging import staged

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Rows solved together.
SEGMENT = 256

#: Role written last: none yet, system, user, assistant. A repaired conversation ends in the first or the last of these.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
ENDS = (NONE, ASSISTANT)
_TURN_AFTER = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_INSERTS = tuple((state, _TURN_AFTER[state], "I", INSERT_COST) for state in STATES)

_SPACE = r"\x20\x09-\x0D"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


@lru_cache(None)
def _row_edits(initial: str, fault: str) -> tuple[tuple[int, int, str, int], ...]:
    """(state before, state after, letter, cost) of each edit that reads a row."""
    found = [(state, state, "D", DELETE_COST) for state in STATES]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        found += [(state, after, "R", REROLE_COST + extra) for state, after in enumerate(_TURN_AFTER)]
        found += [(state, after, "K", extra) for state, after in enumerate(_TURN_AFTER) if initial == "-sua"[after]]
        if initial == "s":
            found.append((NONE, SYSTEM, "K", extra))
    return tuple(found)


@lru_cache(1 << 16)
def cheapest_edits(initials: str, faults: str, start: int = NONE, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from state ``start`` to one of ``ends``; of equal costs the least letters.

    initials: s, u, a or another letter for each row; faults: b (blank), d (duplicate), t (truncated) or a dot.
    """
    n = len(initials)
    rows = [_row_edits(*row) for row in zip(initials, faults)]

    def onward(at: int, state: int) -> Iterator[tuple[tuple[int, int], str, int]]:
        for before, after, letter, cost in _INSERTS:
            if before == state:
                yield (at, after), letter, cost
        for before, after, letter, cost in rows[at] if at < n else ():
            if before == state:
                yield (at + 1, after), letter, cost

    def back(at: int, state: int) -> Iterator[tuple[tuple[int, int], str, int]]:
        for before, after, letter, cost in _INSERTS:
            if after == state:
                yield (at, before), letter, cost
        for before, after, letter, cost in rows[at - 1] if at else ():
            if after == state:
                yield (at - 1, before), letter, cost

    # Only keeping a row can be free, so nodes of equal cost are final in the order of the rows read.
    ahead, behind = [(0, 0, "", start)], [(0, 0, "", end) for end in ends]
    heapq.heapify(behind)
    from_start: dict[tuple[int, int], tuple[int, str]] = {}
    from_end: dict[tuple[int, int], tuple[int, str]] = {}
    best = float("inf")
    while ahead and behind and ahead[0][0] + behind[0][0] <= best:
        forward = ahead[0][0] <= behind[0][0]
        heap, done, other, step = (ahead, from_start, from_end, onward) if forward else (behind, from_end, from_start, back)
        cost, read, letters, state = heapq.heappop(heap)
        node = (read if forward else n - read, state)
        if node in done:
            continue
        done[node] = cost, letters
        if node in other:
            best = min(best, cost + other[node][0])
        for target, letter, price in step(*node):
            if target in other:
                best = min(best, cost + price + other[target][0])
            if target not in done:
                at = target[0] if forward else n - target[0]
                heapq.heappush(heap, (cost + price, at, letters + letter if forward else letter + letters, target[1]))
    found = []
    for node, (cost, letters) in from_start.items():
        if node in from_end and cost + from_end[node][0] == best:
            found.append(letters + from_end[node][1])
        found += [letters + letter + from_end[target][1] for target, letter, price in onward(*node)
                  if target in from_end and cost + price + from_end[target][0] == best]
    return (int(best), min(found)) if found else None


def _illegal(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


_SEGMENT_FIELDS = ("conv_id", "at", "whole", "first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal", "first", "last", "paths")
_SEGMENT_SCHEMA = ("conv_id long, at long, whole boolean, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, "
                   "illegal long, first string, last string, paths array<struct<start:int,end:int,cost:long,audit:string>>")
_PATHS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_ARROW = pa.schema([(name, pa.int64()) for name in _SEGMENT_FIELDS[:2]] + [("whole", pa.bool_())] + [(name, pa.int64()) for name in _SEGMENT_FIELDS[3:10]]
                   + [("first", pa.string()), ("last", pa.string()), ("paths", _PATHS)])


def _solved(conv_id: int | None, at: int, whole: bool, rows: list[tuple]) -> dict:
    """A segment's counts and cheapest edits; ``whole``: it holds its conversation from start to end."""
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials, faults = ("".join(part) for part in list(zip(*rows))[1:])
    ways = [(NONE, ENDS)] if whole else [(start, (end,)) for start in STATES for end in STATES]
    found = [(start, ends[-1], cheapest_edits(initials, faults, start, ends)) for start, ends in ways]
    return {
        "conv_id": conv_id, "at": at, "whole": whole, "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
        "turns": len(set(turns)), "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": _illegal(initials), "first": initials[0], "last": initials[-1],
        "paths": [{"start": start, "end": end, "cost": way[0], "audit": way[1]} for start, end, way in found if way]}


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve the segments of sorted rows; what touches the border of the partition may go on in another one."""
    rows: list[tuple] = []
    current, at, opened, out = None, 0, False, []  # opened: the present conversation's first row is known to be in ``rows``

    def close(whole: bool) -> None:
        if rows:
            out.append(_solved(current, at, whole, rows))
            rows.clear()

    begun = False
    for batch in batches:
        for conv_id, place, turn, initial, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "at", "turn", "initial", "fault"))):
            if begun and conv_id != current:
                close(opened)
                opened = True
            elif len(rows) == SEGMENT:
                close(False)
                opened = False
            if not rows:
                current, at = conv_id, place
            begun = True
            rows.append((turn, initial, fault))
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, _ARROW)
            out.clear()
    close(False)
    if out:
        yield pa.RecordBatch.from_pylist(out, _ARROW)


def _joined(segments: pd.DataFrame) -> pd.DataFrame:
    """One conversation's segments put together: counts, and the cheapest way through them."""
    ways: dict[int, tuple[int, str]] = {NONE: (0, "")}
    counts = dict.fromkeys(_COUNTS, 0)
    turns, first_turn, last_turn, last = 0, None, None, ""
    for row in segments.sort_values("at").itertuples():
        for name in ("blank", "duplicate", "truncated", "illegal"):
            counts[name] += getattr(row, name)
        counts["illegal"] += _illegal(last + row.first)
        last = row.last
        if row.turns:
            turns += row.turns - (last_turn == row.first_turn)
            first_turn = row.first_turn if first_turn is None else first_turn
            last_turn = row.last_turn
        least: dict[int, int] = {}
        onward = [(ways[p["start"]][0] + p["cost"], p) for p in row.paths if p["start"] in ways]
        for cost, path in onward:
            least[path["end"]] = min(cost, least.get(path["end"], cost))
        ways = {end: (low, min(ways[p["start"]][1] + p["audit"] for cost, p in onward if p["end"] == end and cost == low)) for end, low in least.items()}
    if turns:
        counts["gaps"] = int(last_turn - first_turn + 1 - turns)
    cost, audit = min(ways[end] for end in ENDS if end in ways)
    conv_id = segments["conv_id"].iloc[0]
    return pd.DataFrame([[None if pd.isna(conv_id) else conv_id, *counts.values(), cost, audit]],
                        columns=["conv_id", *_COUNTS, "cost", "audit"]).astype({"conv_id": "Int64"})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to the rows that follow it and hash the result."""
    result: dict | None = None
    digest, read, state, lines = hashlib.sha256(), 0, NONE, 0

    def write(role: str, text: str) -> None:
        nonlocal lines
        digest.update((("\n" if lines else "") + role + ":" + text).encode())
        lines += 1

    def insert() -> None:
        nonlocal read, state
        while result["audit"][read : read + 1] == "I":
            read, state = read + 1, _TURN_AFTER[state]
            write(_NAMES[state], "")

    def finished() -> dict:
        insert()
        return result | {"repaired_sha256": digest.hexdigest()}

    names = ("conv_id", *_COUNTS, "cost", "audit")
    schema = pa.schema([(name, pa.int64()) for name in names[:-1]] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                if result is not None:
                    out.append(finished())
                result = {name: row[name] for name in names}
                digest, read, state, lines = hashlib.sha256(), 0, NONE, 0
                continue
            insert()
            edit, read = result["audit"][read], read + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and row["role"][0] == "s" else _TURN_AFTER[state]
                write(_NAMES[state] if edit == "R" else row["role"], row["text"])
        yield pa.RecordBatch.from_pylist(out, schema)
    if result is not None:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and digest of each conversation.

    rows: conv_id, turn, role and text. ids: a ``conv_id`` column; those without rows are reported too, with nothing to repair.
    Gives conv_id, gaps (turn numbers missing), blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other),
    cost, audit (one letter an edit: Keep, Delete, Rerole, Insert) and repaired_sha256 (lines ``role:text``).
    """
    ensure_importable(rows.sparkSession)
    rows = staged(rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
                  .withColumn("row", F.monotonically_increasing_id()), "conversation-rows")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    fault = F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b").when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t").otherwise(".")
    marked = rows.select("conv_id", "turn", "row", initial.alias("initial"), fault.alias("fault"),
                         F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"))
    first = marked.groupBy("conv_id", "a", "b").agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        F.col("conv_id").alias("_conv"), F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("first.row").alias("_first"))
    again = marked.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")), "left").select(
        "conv_id", "turn", "row", "initial", F.when((F.col("fault") != "b") & (F.col("_first") != F.col("row")), "d").otherwise(F.col("fault")).alias("fault"))
    ordered = staged(again, "conversation-faults").repartitionByRange("conv_id", "turn", "row").sortWithinPartitions("conv_id", "turn", "row")
    segments = staged(ordered.withColumn("at", F.monotonically_increasing_id()).mapInArrow(_segments, _SEGMENT_SCHEMA), "conversation-segments")
    path = F.col("paths")[0]
    gaps = F.when(F.col("turns") > 0, F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns")).otherwise(0)
    whole = segments.filter("whole").select("conv_id", gaps.cast("long").alias("gaps"), *_COUNTS[1:], path["cost"].alias("cost"), path["audit"].alias("audit"))
    kinds = "conv_id long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", cost long, audit string"
    edits = whole.unionByName(segments.filter("NOT whole").groupBy("conv_id").applyInPandas(_joined, kinds))
    if ids is not None:
        there = edits.select(F.col("conv_id").alias("found"))
        missing = ids.select("conv_id").distinct().join(there, F.col("conv_id").eqNullSafe(F.col("found")), "left_anti")
        edits = edits.unionByName(missing.select("conv_id", *[F.lit(0).cast("long").alias(name) for name in (*_COUNTS, "cost")], F.lit("").alias("audit")))
    stream = edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "row")
    return stream.mapInArrow(_digests, kinds + ", repaired_sha256 string")
