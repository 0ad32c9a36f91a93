"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

from tidewater.llm import dialogue

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(marks: str) -> tuple[int, str]:
    """(cost, edits) by trying every edit, at most four inserts in a row."""

    @lru_cache(None)
    def best(at: int, last: str, inserted: int):
        ways = [(0, "")] if at == len(marks) and last in ("", "a") else []
        if inserted < 4 and (rest := best(at, NEXT[last], inserted + 1)):
            ways.append((2 + rest[0], "I" + rest[1]))
        if at < len(marks):
            mark = marks[at]
            steps = [(3, "D", last)]
            if not mark.isdigit():
                steps.append((2 + mark.isupper(), "R", NEXT[last]))
                if mark.lower() == NEXT[last] or (mark.lower() == "s" and not last):
                    steps.append((int(mark.isupper()), "K", mark.lower()))
            ways += [(cost + rest[0], edit + rest[1]) for cost, edit, to in steps if (rest := best(at + 1, to, 0))]
        return min(ways, default=None)

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(4)
    for _ in range(3000):
        marks = "".join(draw.choices("suaxSUAX0123", k=draw.randrange(10)))
        edits = dialogue.cheapest_edits(marks)
        assert (dialogue.edits_cost(marks, edits), edits) == cheapest(marks), marks


def test_long_conversation():
    marks = "".join(random.Random(5).choices("uauauasUA0x", k=90))
    assert dialogue.cheapest_edits(marks) == cheapest(marks)[1]
    assert dialogue.cheapest_edits("ua" * 100_000) == "K" * 200_000


def repaired(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(spark, monkeypatch):
    monkeypatch.setattr(dialogue, "TURNS_PER_BLOCK", 2)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello "),
            (2, None, "user", "Why?"), (2, None, None, None), (3, 7, "assistant", "Yes.\n"), (None, 1, "user", " \t"),
            (5, 3, "tool", "é 3."), (5, 2, "user", "x" * 200_000)]
    turns = spark.createDataFrame([(*row, "c", "a") for row in rows], "conv_id long, turn long, role string, text string, conv string, audit string")
    everything = spark.createDataFrame([(n,) for n in (1, 2, 3, None, 5, 6)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in dialogue.repair_report(turns, everything).collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", repaired("system:Be kind.", "user:Hi!", "assistant:Hello ")),
        2: (0, 1, 0, 0, 1, 5, "DKI", repaired("user:Why?", "assistant:")),
        3: (0, 0, 0, 0, 0, 2, "IK", repaired("user:", "assistant:Yes.\n")),
        None: (0, 1, 0, 0, 0, 3, "D", repaired("")),
        5: (0, 0, 0, 1, 1, 3, "KR", repaired("user:" + "x" * 200_000, "assistant:é 3.")),
        6: (0, 0, 0, 0, 0, 0, "", repaired("")),
    }
    assert dialogue.repair_report(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    turns = dialogue.prepared(spark.createDataFrame([(1, 1, "assistant", "Yes."), (1, 2, "assistant", "No.")],
                                                    "id int, turn int, role string, text string"), "id")
    rows = dialogue.repair(turns, dialogue.audit(turns)).orderBy("place").collect()
    assert [tuple(row) for row in rows] == [(1, 0, "R", "user", "Yes."), (1, 1, "K", "assistant", "No.")]
