"""Conversation repair against every possible list of edits.  All turns are made up for the tests."""

import random
import re

from tillsight.llm.conversations import cheapest_edits, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn int, role string, text string, cost int, audit string"


def every_repair(codes):
    """The cheapest edits found by trying all of them, with up to three insertions."""
    best = (2 * len(codes), "D" * len(codes))

    def go(i, roles, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(codes) and LEGAL.fullmatch(roles):
            best = min(best, (cost, edits))
        if inserted < 3:
            for role in "ua":
                go(i, roles + role, cost + 5, edits + "I", inserted + 1)
        if i < len(codes):
            go(i + 1, roles, cost + 2, edits + "D", inserted)
            if codes[i] != "-":
                extra = 5 * codes[i].isupper()
                go(i + 1, roles + codes[i].lower(), cost + extra, edits + "K", inserted)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 1, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def test_edits_equal_the_best_of_all():
    draw = random.Random(1)
    for _ in range(600):
        codes = "".join(draw.choices("suauauaxSUAX-", k=draw.randint(0, 6)))
        assert cheapest_edits(codes) == every_repair(codes), codes


def test_long_conversations_come_through():
    codes = "s" + "ua" * 400 + "-" + "u" + "ua" * 300
    assert cheapest_edits(codes) == (4, "K" * 801 + "D" + "D" + "K" * 600)


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], TURNS)
    return {row.conv_id: row for row in repair_conversations(turns).collect()}


def test_faults_gaps_and_repaired_turns(spark):
    found = repaired(
        spark,
        [
            (1, 0, "system", "Be brief."),
            (1, 2, "user", "Hello?"),
            (1, 3, "user", "Hello?"),
            (1, 4, "user", " \n"),
            (1, 7, "assistant", "Hi! "),
            (2, 1, "user", "Which one?"),
            (2, 2, "user", "The left one."),
            (3, None, None, None),
            (3, None, "tool", "It is done."),
            (3, None, "assistant", "and so on"),
            (None, 5, "assistant", "Unowned."),
            (4, 1, "user", "long " * 200_000 + "end."),
            (4, 2, "assistant", "."),
        ],
    )
    first = found[1]
    assert (first.n_turns, first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (5, 3, 1, 1, 0, 2)
    assert (first.cost, first.audit) == (4, "KKDDK")
    assert [(t.role, t.text) for t in first.repaired] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi! ")]
    assert (found[2].cost, found[2].audit, found[2].illegal) == (1, "KR", 1)
    assert [t.role for t in found[2].repaired] == ["user", "assistant"]
    odd = found[3]
    assert (odd.gaps, odd.blank, odd.truncated, odd.illegal, odd.cost, odd.audit) == (0, 1, 1, 2, 6, "DDD")
    assert odd.repaired == []
    assert (found[None].cost, found[None].audit) == (2, "D")
    assert (found[4].cost, found[4].audit, len(found[4].repaired[0].text)) == (0, "KK", 1_000_004)


def test_no_turns(spark):
    assert repaired(spark, []) == {}
