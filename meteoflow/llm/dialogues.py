"""Repair of conversations with the fewest edits, by an auction for shortest paths.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. The ways to repair one form a lattice: a node
is a place between turns together with the role that came last, an arc an edit
with an integer cost. Every node has a price. A path starts at a node and
is extended along the cheapest arc; where the price of its last node lies
below that arc's cost and the next price, the price rises and the path is
contracted. Starting from the places near the end first, each path soon meets
prices that no longer change. Converged prices are costs to the end, so that an
arc is on a cheapest path exactly if it is tight; of the tight arcs the one
whose letter comes first is followed.

The prices at a place follow from those at the next one and the kind of the
turn between, of which there are few, so that each case is auctioned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and what a truncated turn costs that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States: what came last. `_AFTER[state]` has the state after each role that may follow; `_WANTED` the one an edit makes.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_WANTED = (_USER, _USER, _ASSISTANT, _USER)
#: Kinds of turn: the role's initial, and whether it is fine, truncated or has to go.
_INITIALS, FINE, SHORT, GONE = "sua?", 0, 1, 2
_END = len(_INITIALS) * 3
_BLANK, _STOP = r"\A[\x20\x09-\x0D]*\z", r"[.!?][\x20\x09-\x0D]*\z"
PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def _arcs(kind: int, state: int) -> list[tuple[str, int, bool, int]]:
    """(letter, cost, whether it passes the turn, next state) of every edit at a place."""
    arcs = [("I", INSERT, False, _WANTED[state])]
    if kind == _END:
        return arcs + ([("", 0, True, state)] if state in (_START, _ASSISTANT) else [])
    initial, fault = _INITIALS[kind // 3], kind % 3
    arcs.append(("D", DELETE, True, state))
    if fault != GONE:
        stays = TRUNCATED if fault == SHORT else 0
        arcs.append(("R", REROLE + stays, True, _WANTED[state]))
        if initial in _AFTER[state]:
            arcs.append(("K", stays, True, _AFTER[state][initial]))
    return arcs


def _auction(kind: int, beyond: tuple[int, ...]) -> list[int]:
    """Converged prices of the four nodes at a place, given those at the next."""
    prices, converged = [0] * 4, set()
    for origin in range(4):
        path = [origin]
        while path[-1] not in converged:
            last = path[-1]
            value, passes, head = min((cost + (beyond if passes else prices)[head], passes, head)
                                      for _, cost, passes, head in _arcs(kind, last))
            if prices[last] < value:
                prices[last] = value
                if len(path) > 1:
                    path.pop()
            elif passes:
                break
            else:
                path.append(head)
        converged.update(path)
    return prices


@lru_cache(maxsize=None)
def _place(kind: int, beyond: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[str, int], ...]]:
    """(least price, prices above it, and for every state the edits up to the next place with the state there)."""
    prices, steps = _auction(kind, beyond), []
    for state in range(4):
        letters, passes = "", False
        while not passes:
            letter, passes, state = min((letter, passes, head) for letter, cost, passes, head in _arcs(kind, state)
                                        if prices[state] == cost + (beyond if passes else prices)[head])
            letters += letter
        steps.append((letters, state))
    least = min(prices)
    return least, tuple(p - least for p in prices), tuple(steps)


def cheapest_edits(kinds: np.ndarray) -> tuple[int, str]:
    """(cost, letters of the edits) that repair turns of the given kinds; of equally cheap ones the first in ASCII."""
    cost, beyond, places = 0, (0,) * 4, []
    for kind in (_END, *kinds[::-1].tolist()):
        least, beyond, steps = _place(kind, beyond)
        cost += least
        places.append(steps)
    state, audit = _START, []
    for steps in reversed(places):
        letters, state = steps[state]
        audit.append(letters)
    return cost + beyond[_START], "".join(audit)


def _in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, whose nulls are read as one space, with a digest for turns of one number."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).where("conv_id is not null")
            .withColumn("digest", F.unhex(F.md5("text"))))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """(conv_id, its rows) of rows that come in order of conv_id."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b == a:
                continue
            if held and held[0].column("conv_id")[0].as_py() != ids[a]:
                yield held[0].column("conv_id")[0].as_py(), pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield held[0].column("conv_id")[0].as_py(), pa.Table.from_batches(held)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of (conv_id, turn, role, text).

    gaps counts missing turn numbers between the least and the greatest;
    blank, duplicate and truncated count turns by their first fault, illegal
    pairs of neighbours whose roles may not follow each other. audit has one
    letter an edit: K keeps a turn, R gives it the role that is due, D deletes
    it, I inserts an empty turn. Null roles and texts are read as one space,
    null turn numbers come first, repeated rows are duplicates, and rows without
    conv_id take no part. A task holds a few bytes for each turn of a
    conversation, never the texts.
    """
    by_turn = F.col("turn").asc_nulls_first()
    fault = F.when(F.col("text").rlike(_BLANK), "blank").when(~F.col("text").rlike(_STOP), "truncated")
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(by_turn))
    rows = (_in_order(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault")).repartition("conv_id")
            .withColumn("repeat", repeat).sortWithinPartitions("conv_id", by_turn, "role", "digest", "repeat")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
                    F.when((F.col("repeat") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate")
                    .otherwise(F.col("fault")).alias("fault")))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _conversations(batches):
            initials = pc.fill_null(pc.index_in(rows.column("initial"), pa.array(list("sua"))), 3).to_numpy()
            fault = pc.fill_null(pc.index_in(rows.column("fault"), pa.array(["truncated", "blank", "duplicate"])), -1).to_numpy()
            kinds = initials * 3 + np.select([fault > 0, fault == 0], [GONE, SHORT], FINE)
            numbers = rows.column("turn").drop_null()
            ends = pc.min_max(numbers)
            gaps = ends["max"].as_py() - ends["min"].as_py() + 1 - pc.count_distinct(numbers).as_py() if len(numbers) else 0
            legal = np.isin(initials[:-1] * 4 + initials[1:], [1, 6, 9])  # su, ua, au
            cost, audit = cheapest_edits(kinds)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "gaps": gaps, "blank": int((fault == 1).sum()), "duplicate": int((fault == 2).sum()),
                "truncated": int((fault == 0).sum()), "illegal": int((~legal).sum()), "cost": cost, "audit": audit}], _SCHEMA)

    return rows.mapInArrow(plan, PLAN)


_SCHEMA = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string())])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, place, edit, role, text), places from 0.

    The rows of a conversation lie in one partition, in order; texts pass through one by one.
    """
    rows = _in_order(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", "text")
    heads = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    ordered = (rows.unionByName(heads).repartition("conv_id")
               .sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", "digest")
               .select("conv_id", "part", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            out: list[tuple[int, int, str, str, str]] = []
            for conv_id, part, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    audit, at, place, last = text, 0, 0, ""
                end = at + part
                while end < len(audit) and audit[end] == "I":  # turns put in right after this one
                    end += 1
                edits, at = audit[at:end], end
                for edit in edits:
                    if edit == "D":
                        continue
                    own = role if edit == "K" else "assistant" if last == "u" else "user"
                    out.append((conv_id, place, edit, own, "" if edit == "I" else text))
                    place, last = place + 1, own[:1]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [()] * 5, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                ["conv_id", "place", "edit", "role", "text"])

    return ordered.mapInArrow(repair, TURNS)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired turns as role:text, joined by line breaks; rows come as `repaired_turns` gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _named(done)
        if current is not None:
            yield _named([(current, state.hexdigest())])

    def _named(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([d[0] for d in done], pa.int64()),
                                           "sha256": pa.array([d[1] for d in done], pa.string())})

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")
