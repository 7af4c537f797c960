"""Repairing conversations against an exhaustive search. All turns here are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random

from pyspark.sql import functions as F

from tickerlake.llm.conversation_repair import repair_conversations
from tickerlake.llm.digests import line_digests
from tickerlake.llm.turn_alignment import align, steps

# What may follow, by what stands before: nothing, a system turn, a user turn, an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def least_repair(codes: str) -> tuple[int, str]:
    """Cost and audit by trying every edit of every turn."""

    @functools.lru_cache(None)
    def rest(i: int, before: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(codes) and before in ("", "a") else []

        def add(cost: int, edit: str, after: tuple[int, str]) -> None:
            ways.append((cost + after[0], edit + after[1]))

        if i < len(codes):
            add(4, "D", rest(i + 1, before, 0))
        for role in FOLLOWS[before]:
            if i < len(codes) and codes[i] != "d":
                cut_off = 3 if codes[i].isupper() else 0
                if codes[i].lower() == role:
                    add(cut_off, "K", rest(i + 1, role, 0))
                elif role != "s":
                    add(cut_off + 3, "R", rest(i + 1, role, 0))
            if role != "s" and inserted < 3:
                add(3, "I", rest(i, role, inserted + 1))
        return min(ways, default=(1 << 30, ""))

    return rest(0, "", 0)


def test_alignment_equals_exhaustive_search():
    random.seed(5)
    for length in [*range(10)] * 60 + [70, 130]:
        codes = "".join(random.choice("uuuaaaasxUASXdd") for _ in range(length))
        cost, audit, _ = align(codes)
        assert (cost, audit) == least_repair(codes), codes


def test_long_conversation():
    # Two roles are missing far apart, so that the best alignment leaves the diagonal twice.
    codes = "ua" * 700 + "a" + "ua" * 700 + "u"
    cost, audit, system = align(codes)
    assert (cost, audit.count("K"), len(audit), system) == (6, 2802, 2804, False)
    assert "".join(steps(codes, audit, system)).count("K") == 2802


def repaired(spark, turns: list[tuple]) -> tuple[dict, dict]:
    rows = spark.createDataFrame(turns, "id long, turn long, role string, text string, place string").repartition(3)
    repair = repair_conversations(rows, "id", "turn", "role", "text")
    texts: dict = {}
    for row in repair.turns.orderBy("id", "place", "part").collect():
        texts.setdefault(row.id, []).append(f"{row.role}:{row.text}")
    return {row.id: row for row in repair.audits.collect()}, texts


def test_faults_and_repairs(spark):
    audits, texts = repaired(
        spark,
        [
            (1, 0, "user", "Hi.", "?"), (1, 1, "assistant", "Hello!\n", "?"),
            # The answer to turn 2 is missing, turn 4 is blank and turn 7 repeats turn 2.
            (2, 2, "user", "Why?", "?"), (2, 4, "user", " \t", "?"), (2, 5, "user", "How?", "?"),
            (2, 6, "assistant", "So.", "?"), (2, 7, "user", "Why?", "?"),
            (3, None, None, None, None),
            (4, 1, "assistant", "cut off", "?"), (4, None, "system", "Rules.", "?"),
            (5, 3, "user", "One.", "?"), (5, 3, "tool", "Two.", "?"),
        ],
    )
    facts = {key: tuple(row)[1:] for key, row in audits.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 1, 1, 0, 2, 11, "KDIKKD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 1, 1, 6, "KIK"),
        # Turns with the same number go by role: the tool comes first.
        5: (0, 0, 0, 0, 1, *least_repair("xu")),
    }
    assert texts[1] == ["user:Hi.", "assistant:Hello!\n"]
    assert texts[2] == ["user:Why?", "assistant:", "user:How?", "assistant:So."]
    assert 3 not in texts
    assert texts[4] == ["system:Rules.", "user:", "assistant:cut off"]


def test_no_conversations(spark):
    assert repaired(spark, []) == ({}, {})


def test_digests_stream_in_order(spark):
    lines = [(n % 3, n, f"line {n} é") for n in range(500)]
    rows = spark.createDataFrame(lines, "k long, n long, line string").repartition(7)
    found = {row.k: row.sha256 for row in line_digests(rows, "k", ["n"], "line").collect()}
    for key in range(3):
        text = "\n".join(line for k, _, line in lines if k == key)
        assert found[key] == hashlib.sha256(text.encode()).hexdigest()
    assert line_digests(rows.where(F.lit(False)), "k", ["n"], "line").count() == 0
