"""Cheapest repair of conversations whose turns got lost, repeated or mislabelled.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn.  Each turn can be kept, given another role or deleted, and an
empty turn can be inserted anywhere.  The cheapest series of edits is a
shortest path through a lattice whose nodes say how many turns are done and
which role spoke last.

Paths are found by auction.  Every node has a price, at first 0, which never
exceeds the cost from it to the end.  A path grows along the arc of least cost
plus price.  Where even that costs more than the node's own price, the price
rises and the path steps back.  Nodes take turns as the start, the last ones
first, and a path ends at any node whose price is already final.  Then exactly
the arcs of cheapest paths are tight: their cost is the difference of the prices
at their ends.  Following the tight arcs with the least letters gives the
cheapest edits that sort first.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.turns import map_conversations

BLANKS = " \t\n\v\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# The role that spoke last: none, system, user, assistant.
LAST = ["", "s", "u", "a"]
# Neighbouring roles of a sound conversation.
LEGAL = {"su", "ua", "au"}


def _arcs(codes: str, node: int):
    """``cost, letter, next node`` of every edit at ``node``.  One code stands
    for each turn: its role's initial (``o`` for others), as a capital if the
    turn is truncated, or ``x`` if it must go."""
    i, last = divmod(node, 4)
    due = "a" if LAST[last] == "u" else "u"
    to = LAST.index(due)
    if i < len(codes):
        yield DELETE, "D", node + 4
        if codes[i] != "x":
            role, cut = codes[i].lower(), TRUNCATED * codes[i].isupper()
            if role == due or (role == "s" and not last):
                yield cut, "K", 4 * (i + 1) + LAST.index(role)
            yield REROLE + cut, "R", 4 * (i + 1) + to
    elif LAST[last] in ("", "a"):
        yield 0, "", 4 * (i + 1)
    yield INSERT, "I", 4 * i + to


def _prices(codes: str) -> list[int]:
    """The cost from every node to the end, found by auction."""
    end = 4 * (len(codes) + 1)
    price, final = [0] * (end + 1), bytearray(end + 1)
    final[end] = 1
    for start in range(end - 1, -1, -1):
        path = [start]
        while not final[path[-1]]:
            node = path[-1]
            least, to = min((cost + price[to], to) for cost, _, to in _arcs(codes, node))
            if price[node] == least:
                path.append(to)
            else:
                price[node] = least
                if node != start:
                    path.pop()
        for node in path:
            final[node] = 1
    return price


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair, and the first in ASCII order of the edits
    that reach it: Keep, Rerole, Delete, Insert by their initials."""
    price, node, audit = _prices(codes), 0, []
    while node < len(price) - 1:
        letter, node = min((letter, to) for cost, letter, to in _arcs(codes, node) if cost + price[to] == price[node])
        audit.append(letter)
    return price[0], "".join(audit)


# Most conversations are short and share few series of codes.
_remembered = lru_cache(100_000)(cheapest_edits)


def _apply(audit: str, turns: list[tuple[str, str]]) -> list[dict]:
    repaired, rest, last = [], iter(turns), ""
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if last == "u" else "u"]
        repaired.append({"role": role, "text": text})
        last = role[0]
    return repaired


def _repair(rows: list[tuple]):
    turns = [(role or "", text or "") for _, role, text, is_turn in rows if is_turn]
    numbers = {turn for turn, _, _, is_turn in rows if is_turn and turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        said = text.rstrip(BLANKS)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
            code = code.upper() if fault == "truncated" else "x"
        codes.append(code)
    illegal = sum(a[:1] + b[:1] not in LEGAL for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, audit = (_remembered if len(codes) <= 64 else cheapest_edits)("".join(codes))
    return gaps, *faults.values(), illegal, cost, audit, _apply(audit, turns)


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Repair ``turns (conv_id, turn, role, text)``, one row per conversation.

    Columns: ``gaps`` (missing turn numbers between the first and the last), the
    turns whose first fault is to be ``blank``, a ``duplicate`` of an earlier one
    or ``truncated`` (no ``.``, ``!`` or ``?`` at the end), ``illegal`` neighbours
    by role, the ``cost`` and ``audit`` of the edits, and ``repaired``, the turns
    after them.  Blank and duplicate turns are always deleted.

    Null roles and texts count as empty ones, turns without a number come first
    and leave no gap, and rows without ``conv_id`` form one conversation.
    ``expected (conv_id)`` names conversations that get a row even if no turn of
    theirs is left.  An empty table gives an empty result.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", F.lit(True).alias("is_turn"))
    if expected is not None:
        nothing = F.lit(None)
        rows = rows.union(expected.select("conv_id").distinct().select(
            "conv_id", nothing.cast("long"), nothing.cast("string"), nothing.cast("string"), F.lit(False)))
    return map_conversations(rows, _repair, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                            "cost long, audit string, repaired array<struct<role:string,text:string>>")


def repair_report(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """``repair_conversations`` with a SHA-256 of the repaired turns, as
    ``role:text`` lines, in the place of their texts."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = repair_conversations(turns, expected)
    return repaired.withColumn("repaired_sha256", F.sha2(F.concat_ws("\n", lines), 256)).drop("repaired")
