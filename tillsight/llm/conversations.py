"""Repair conversations in which a system turn may come first and then user and assistant take turns.

A conversation's turns are aligned with the role string that it should have, ``(s?(ua)+)?``, for every feasible length
of that string, by edit distance.  A turn can be kept, given another role or deleted, and an empty turn inserted.  The
cheapest list of edits wins, ties going to the one that is least as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"

#: What an edit costs.  A truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 60

RESULT = (
    "conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role: string, text: string>>"
)


def turn_codes(roles: list[str], texts: list[str]) -> tuple[str, dict[str, int]]:
    """One letter per turn, and how many turns have which fault, the first one counting.

    The letter is the role's initial, or ``x`` for an unknown role; upper case for a truncated turn; ``-`` for a turn
    that must go, because it is blank or repeats an earlier one.
    """
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen: set[tuple[str, str]] = set()
    codes = []
    for role, text in zip(roles, texts):
        visible = text.rstrip(SPACES)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ENDINGS else ""
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes.append(initial if not fault else initial.upper() if fault == "truncated" else "-")
        if fault:
            counts[fault] += 1
    return "".join(codes), counts


def _stay(code: str, wanted: str) -> int:
    """What it costs to let a turn stand where the role string has ``wanted``."""
    if code == "-" or (wanted == "s" and code not in "sS"):
        return NEVER
    return (code.lower() != wanted) * REROLE + code.isupper() * TRUNCATED


def _any_repair(codes: str) -> int:
    """The cost of a plain repair: every turn that may stay gets the role that is due.  No better repair costs more."""
    cost = due = 0
    for code in codes:
        if code == "-":
            cost += DELETE
        else:
            cost += _stay(code, "ua"[due % 2])
            due += 1
    return min(cost + due % 2 * INSERT, DELETE * len(codes))


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost and its edits: K(eep), R(erole), D(elete) and I(nsert), in order.

    ``table[i][k]`` is the cost of turning the turns from ``i`` on into the last ``k`` roles.  All lengths of the role
    string end alike, so one table serves them all.  Cells that already cost more than a known repair are left out: too
    many turns left for the roles need deletions, too many roles insertions.
    """
    n, limit = len(codes), _any_repair(codes)
    table: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        here, below = table[i], table[i + 1] if i < n else {}
        for k in range(max(0, n - i - limit // DELETE), n - i + limit // INSERT + 1):
            best = 0 if i == n and k == 0 else below.get(k, NEVER) + DELETE
            if k:
                best = min(best, here.get(k - 1, NEVER) + INSERT)
                if i < n:
                    best = min(best, below.get(k - 1, NEVER) + _stay(codes[i], "au"[k % 2 == 0]))
            if best <= limit:
                here[k] = best
    opening = _opened_by_system(codes, table)
    ends = [(cost, k, False) for k, cost in table[0].items() if k % 2 == 0]
    ends += [(cost, k, True) for k, cost in opening[0].items()]
    least = min(cost for cost, _, _ in ends)
    return least, min(_edits(codes, table, opening, k, system) for cost, k, system in ends if cost == least)


def _opened_by_system(codes: str, table: list[dict[int, int]]) -> list[dict[int, int]]:
    """The same costs where a system turn is still to come before the last ``k`` roles, ``k`` even and not 0."""
    opening: list[dict[int, int]] = [{} for _ in range(len(codes) + 1)]
    if "s" not in codes.lower():
        return opening
    for i in range(len(codes) - 1, -1, -1):
        for k in {*opening[i + 1], *table[i + 1]}:
            if k and k % 2 == 0:
                cost = min(opening[i + 1].get(k, NEVER) + DELETE, table[i + 1].get(k, NEVER) + _stay(codes[i], "s"))
                if cost < NEVER:
                    opening[i][k] = cost
    return opening


def _edits(codes: str, table: list[dict[int, int]], opening: list[dict[int, int]], k: int, system: bool) -> str:
    """Walk the cheapest way through the table, taking the edit with the least letter wherever several are as cheap."""
    i, edits = 0, []
    while i < len(codes) or k:
        left = (opening if system else table)[i][k]
        if i < len(codes) and (opening if system else table)[i + 1].get(k, NEVER) + DELETE == left:
            edits.append("D")
            i += 1
        elif system:
            edits.append("K")
            i, system = i + 1, False
        elif k and table[i].get(k - 1, NEVER) + INSERT == left:
            edits.append("I")
            k -= 1
        else:
            edits.append("K" if codes[i].lower() == "au"[k % 2 == 0] else "R")
            i, k = i + 1, k - 1
    return "".join(edits)


def apply_edits(roles: list[str], texts: list[str], edits: str) -> list[dict[str, str]]:
    """The repaired turns."""
    repaired: list[dict[str, str]] = []
    due, i = "u", 0
    for edit in edits:
        if edit != "D":
            role, text = (ROLES[due], "") if edit == "I" else (roles[i] if edit == "K" else ROLES[due], texts[i])
            repaired.append({"role": role, "text": text})
            due = "a" if role[:1] == "u" else "u"
        i += edit != "I"
    return repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
            roles, texts = [t["role"] for t in turns], [t["text"] for t in turns]
            numbers = {t["turn"] for t in turns} - {None}
            codes, faults = turn_codes(roles, texts)
            cost, audit = cheapest_edits(codes)
            rows.append(
                {
                    "conv_id": conversation,
                    "n_turns": len(turns),
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **faults,
                    "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:])),
                    "cost": cost,
                    "audit": audit,
                    "repaired": apply_edits(roles, texts, audit),
                }
            )
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = {"conv_id": pa.int64(), "audit": pa.string(), "repaired": pa.list_(turn)}
        names = [field.split()[0] for field in RESULT.split(", ")[:9]] + ["repaired"]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(name, types.get(name, pa.int64())) for name in names]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the edits and the repaired turns.

    Turns are taken by number, unnumbered ones first, ties by role and text.  A null role or text counts as one space:
    such a text is blank, such a role unknown.  Each turn counts for its first fault: blank, duplicate (role and text
    as in an earlier turn), truncated (the last visible character ends no sentence).  ``gaps`` are missing turn numbers,
    ``illegal`` the neighbours whose roles cannot follow one another.  Other columns are ignored; an empty table gives
    no rows; turns with a null conv_id form one conversation.  A conversation is repaired in one piece, since its edits
    depend on all of its turns, so it must fit into a task's memory.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(_repair, RESULT)
