"""Conversation repair against an exhaustive search over all edits, on turns
made up for these tests."""

import hashlib
import itertools
import re

import pytest

from orderlens.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report


def every_repair(turns):
    """``(cost, edits)`` of every way to repair ``turns`` with at most two inserts in a row."""
    choices = []
    for role, must_go, truncated in turns:
        own = [("D", 3, "")] + ([] if must_go else [("K", truncated, role), ("R", 2 + truncated, "u"), ("R", 2 + truncated, "a")])
        choices.append(own)
    inserts = [("", 0, "")] + [("I" * len(r), 2 * len(r), r) for r in ("u", "a", "ua", "au")]
    parts = [p for own in choices for p in (inserts, own)] + [inserts]
    for way in itertools.product(*parts):
        if re.fullmatch("(s?(ua)+)?", "".join(w[2] for w in way)):
            yield sum(w[1] for w in way), "".join(w[0] for w in way)


@pytest.mark.parametrize("roles", ["", "s", "a", "ss", "uu", "au", "uua", "aua", "sau", "usa", "xua", "aaa", "asu"])
def test_repair_is_the_cheapest_and_then_the_least(roles):
    for faults in ([], [0], [1], [len(roles) - 1]):
        turns = [(r, i in faults and i % 2 == 0, i in faults and i % 2 == 1) for i, r in enumerate(roles)]
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(e for e, _ in edits)) == min(every_repair(turns))


def test_long_conversations_keep_few_stacks():
    turns = [("u" if i % 7 else "a", i % 50 == 3, i % 11 == 0) for i in range(200_000)]
    cost, edits = cheapest_edits(turns)
    assert cost > 0 and len(edits) == len(turns) + 1


CHATS = [  # made-up chat turns
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 2, "assistant", "It depends"),
    (3, None, "assistant", None), (3, 4, None, "Odd."), (3, 9, "user", " "),
    (None, 1, "user", "No key."), (4, 1, "assistant", "Late."), (4, 0, "user", "é" * 9000 + "?"),
]


def test_repaired_turns_and_report(spark):
    rows = spark.createDataFrame([(*r, "x", 7) for r in CHATS],
                                 "conv_id long, turn long, role string, text string, edit string, place int")
    repaired = repair_conversations(rows)
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r["step"]):
        left.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    assert left[1] == [("K", "system", "Be kind."), ("K", "user", "Hi."), ("K", "assistant", "Hello!")]
    assert left[2] == [("K", "user", "Why?"), ("D", None, None), ("K", "assistant", "It depends")]
    assert left[3] == [("D", None, None), ("D", None, None), ("D", None, None)]
    assert left[None] == [("K", "user", "No key."), ("I", "assistant", "")]

    report = {r["conv_id"]: r for r in repair_report(repaired).collect()}
    assert set(report) == {1, 2, 3, 4, None}
    assert tuple(report[2])[1:8] == (1, 0, 1, 1, 1, 4, "KDK")
    assert tuple(report[3])[1:8] == (4, 2, 0, 0, 2, 9, "DDD")
    assert report[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert report[4]["repaired_sha256"] == hashlib.sha256(f"user:{'é' * 9000}?\nassistant:Late.".encode()).hexdigest()
    assert repair_report(repair_conversations(rows.where("conv_id = 99"))).count() == 0
