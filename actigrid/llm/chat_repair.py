"""The cheapest repair of damaged conversations.

A sound conversation is empty, or user and assistant take turns and the assistant has the last
word; a system turn may come first. Rows are kept, given another role or deleted, and empty turns
are inserted, so that this holds at the least cost.

Costs are found from the last row back to the first: for every row and state (what the previous
turn was), the least cost of all that follows. Only every so many rows, about the square root of
their number, is that vector kept. The walk forward works out the vectors of one block at a time
from there, and takes the least letter among the edits that keep to the least cost.
"""

from __future__ import annotations

from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actigrid.llm.tables import whole_groups

RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; the last is that of keeping a text that breaks off
BLANKS = " \t\n\v\f\r"

# What came before: nothing, a system turn, a user turn, an assistant turn. By state: the role that
# may always follow, the state after it, and the state after each role that may follow.
WANTED = ["user", "user", "assistant", "user"]
AFTER_WANTED = [2, 2, 3, 2]
AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
ENDS = (0, 2 * INSERT, INSERT, 0)  # cost of ending in each state

Row = tuple[str, bool, int]  # the role's initial, whether the row must go, what keeping it costs


def _before(row: Row, after: tuple) -> tuple:
    """The least costs from a row on, by state, given those from the next row on."""
    initial, must_go, extra = row
    cost = [DELETE + c for c in after]
    if not must_go:
        for state in range(4):
            kept = extra + after[AFTER[state][initial]] if initial in AFTER[state] else cost[state]
            cost[state] = min(cost[state], kept, extra + RENAME + after[AFTER_WANTED[state]])
    nothing, system, user, assistant = cost
    asked = min(user, INSERT + assistant)
    return min(nothing, INSERT + asked), min(system, INSERT + asked), asked, min(assistant, INSERT + user)


def cheapest_edits(rows: list[Row]) -> tuple[int, list[tuple[str, str | None]]]:
    """The least cost, and the edits in order with the role that each one gives.

    Edits are (D)elete, (I)nsert, (K)eep and (R)ename. Of equally cheap repairs, it is the one
    whose letters come first in order.
    """
    width = isqrt(len(rows)) + 1
    kept, costs = {len(rows): ENDS}, ENDS
    for at in range(len(rows) - 1, -1, -1):
        costs = _before(rows[at], costs)
        if at % width == 0:
            kept[at] = costs
    edits, state = [], 0
    for start in range(0, len(rows), width):
        end = min(start + width, len(rows))
        block = [kept[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(_before(rows[at], block[-1]))
        block.reverse()
        for at in range(start, end):
            here, after, (initial, must_go, extra) = block[at - start], block[at - start + 1], rows[at]
            while True:
                wanted = AFTER_WANTED[state]
                if here[state] == DELETE + after[state]:
                    edits.append(("D", None))
                    break
                if here[state] == INSERT + here[wanted]:
                    edits.append(("I", WANTED[state]))
                    state = wanted
                elif initial in AFTER[state] and here[state] == extra + after[AFTER[state][initial]]:
                    edits.append(("K", None))
                    state = AFTER[state][initial]
                    break
                else:
                    edits.append(("R", WANTED[state]))
                    state = wanted
                    break
    while ENDS[state]:
        edits.append(("I", WANTED[state]))
        state = AFTER_WANTED[state]
    return kept[0][0], edits


def repair(turns: list, roles: list[str], texts: list[str]) -> dict:
    """The faults of one conversation's rows, in order, and its repaired turns."""
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append((role[:1], fault in ("blank", "duplicate"), CUT_OFF if fault == "truncated" else 0))
    cost, edits = cheapest_edits(rows)
    repaired, row = [], iter(zip(roles, texts, strict=True))
    for edit, role in edits:
        old_role, text = ("", "") if edit == "I" else next(row)
        if edit != "D":
            repaired.append({"role": role or old_role, "text": text})
    known = [t for t in turns if t is not None]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return {"gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(e for e, _ in edits), "turns": repaired}


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repaired_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each conversation with its faults counted and its structure repaired.

    Returns the id and, as whole numbers: ``gaps`` in the turn numbers, ``blank`` rows, ``duplicate``
    rows (role and text came before), ``truncated`` rows (the text does not end in ``.``, ``!`` or
    ``?``), ``illegal`` pairs of neighbouring roles, and the ``cost`` of the repair. ``audit`` has a
    letter per edit, and ``turns`` the repaired (role, text) turns.

    Rows go by turn, null first, then by role and text. Roles are told apart by their first letter;
    a role that is none of s, u and a is replaced or its row deleted. A null role or text reads as
    empty, a null id is a conversation of its own, and other columns are not read. A task holds one
    conversation's texts at a time.
    """
    rows = rows.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )

    def run(batches):
        for batch in whole_groups(batches, "conv"):
            conv, turn, role, text = (c.to_pylist() for c in batch.columns)
            found, start = [], 0
            for at in range(1, len(conv) + 1):
                if at == len(conv) or conv[at] != conv[start]:
                    found.append({"conv": conv[start], **repair(turn[start:at], role[start:at], text[start:at])})
                    start = at
            kinds = [("conv", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("turns", _TURNS)]
            yield pa.RecordBatch.from_pylist(found, pa.schema(kinds))

    counts = ", ".join(f"{c} long" for c in COUNTS)
    sorted_rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    repaired = sorted_rows.mapInArrow(run, f"conv long, {counts}, audit string, turns array<struct<role string, text string>>")
    return repaired.withColumnRenamed("conv", conv_col)


def turns_digest(turns: Column) -> Column:
    """SHA-256 of the turns as ``role:text``, joined by line breaks."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
