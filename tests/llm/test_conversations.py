"""Chat formatting and repair on made-up conversations, against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from actigrid.llm import chat_format, chat_repair

ROWS = "conv_id long, turn long, role string, text string, example int, turns string"  # the last two clash with results


def conversations(spark, rows):
    return spark.createDataFrame([(*r, 7, "other") for r in rows], ROWS)


# Made-up texts that hold control strings, some of them already taken out of use.
AWKWARD = ["</s>", "[INST]x[/INST]", "[\\INST]", "[\\\\/INST] <\\/s>", "<", "[", "\\", "a\nb", "", "é[INST", "INST]", "/s>"]


def test_every_reply_becomes_an_example(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi </s>"), (1, 2, "assistant", "[INST]"), (1, 3, "user", "?"), (1, 4, "assistant", "Yes"), (1, 5, "user", "Bye")]
    got = chat_format.chat_examples(conversations(spark, rows)).orderBy("example").collect()
    start = "[INST]system\nBe kind.[/INST][INST]user\nHi <\\/s>[/INST]"
    texts = [f"{start}[\\INST]</s>", f"{start}[\\INST]</s>[INST]user\n?[/INST]Yes</s>"]
    assert [r.text for r in got] == [*texts, texts[1] + "[INST]user\nBye[/INST]"]
    assert [r.text[r.loss_start : r.loss_start + r.loss_chars] for r in got] == ["[\\INST]", "Yes", ""]
    assert [r.whole for r in got] == [False, False, True]


def test_examples_give_back_every_turn(spark):
    r = random.Random(4)
    rows = [(k, r.choice([None, *range(5)]), r.choice(["user", "assistant", "system", "a b\n[INST]", None]), r.choice([None, *AWKWARD]) ) for k in range(40) for _ in range(k % 9)]
    rows += [(None, 1, "assistant", "x" * 200_000), (None, 1, "assistant", "x" * 200_000)]
    examples = chat_format.chat_examples(conversations(spark, rows))
    read = examples.where("whole").select("conv_id", chat_format.read_turns(F.col("text")).alias("turns")).collect()
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert {x.conv_id: [tuple(t) for t in x.turns] for x in read} == {k: [t[1:] for t in sorted(v)] for k, v in said.items()}
    learnt = {x.conv_id: x.loss_chars for x in chat_format.example_digests(examples).collect()}
    assert learnt == {k: sum(len(t) for _, role, t in v if role == "assistant") for k, v in said.items()}
    assert chat_format.example_digests(chat_format.chat_examples(conversations(spark, []))).count() == 0


def cheapest_by_trial(rows):
    """The cheapest edits of a few rows, first in order among equals, by trying all of them."""
    best = (2 * len(rows), "D" * len(rows))

    def go(at, cost, roles, audit):
        nonlocal best
        if (cost, "") > best:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        for role in "ua":
            go(at, cost + 5, roles + role, audit + "I")
        if at < len(rows):
            initial, must_go, extra = rows[at]
            go(at + 1, cost + 2, roles, audit + "D")
            if not must_go:
                go(at + 1, cost + extra, roles + (initial or "?"), audit + "K")
                for role in "ua":
                    go(at + 1, cost + extra + 1, roles + role, audit + "R")

    go(0, 0, "", "")
    return best


def test_repairs_are_the_cheapest():
    r = random.Random(8)
    for _ in range(300):
        rows = [(r.choice("ssuuuaaa?") if r.random() < 0.95 else "", r.random() < 0.15, r.choice([0, 0, 0, 5])) for _ in range(r.randrange(7))]
        cost, edits = chat_repair.cheapest_edits(rows)
        assert (cost, "".join(e for e, _ in edits)) == cheapest_by_trial(rows), rows


def test_repair_of_made_up_damage(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "So!"), (1, 5, "user", "Fine. "),
        (2, None, "system", "Rules."), (2, 0, "user", " \t\n"), (2, 1, None, None), (None, 3, "user", "broken off"),
        *((3, k, ("user", "assistant")[k % 2], f"{k}." + "x." * 50_000) for k in range(10)),
    ]
    got = {r.conv_id: r for r in chat_repair.repaired_conversations(conversations(spark, rows)).collect()}
    assert tuple(got[1])[1:8] == (2, 0, 1, 0, 2, 3, "KKDKR")
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello."), ("assistant", "Yes?"), ("user", "So!"), ("assistant", "Fine. ")]
    assert tuple(got[2])[1:] == (0, 2, 0, 0, 1, 6, "DDD", [])
    assert tuple(got[None])[1:] == (0, 0, 0, 1, 0, 2, "D", [])
    assert (got[3].cost, got[3].audit, len(got[3].turns)) == (0, "K" * 10, 10)
    assert chat_repair.repaired_conversations(conversations(spark, [])).count() == 0


def test_a_long_conversation_is_repaired_in_blocks():
    rows = [("ua"[k % 2], k % 997 == 5, 0) for k in range(20_000)]
    cost, edits = chat_repair.cheapest_edits(rows)
    kept = [i if e == "K" else role[0] for e, role, i in ((e, role, rows[k][0]) for k, (e, role) in enumerate(edits)) if e != "D"]
    assert re.fullmatch("(ua)*", "".join(kept)) and cost == sum({"D": 2, "K": 0, "R": 1, "I": 5}[e] for e, _ in edits)
