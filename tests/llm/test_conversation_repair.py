"""Conversation repair against a plain search over all states. All conversations are made up for these tests."""

import hashlib
import random

import pytest

from larder.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int"


def plain_edits(turns, entry, goals):
    """Least cost and first letters over all ways, one turn after the other."""
    best = {entry: (0, "")}

    def insert():
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                to, way = repair.NEXT_SPEAKER[state], (cost + 2, audit + "I")
                best[to] = min(way, best.get(to, way))

    for turn in turns:
        insert()
        after = {}
        for state, (cost, audit) in best.items():
            for letter, more, to in turn.moves(state):
                way = cost + more, audit + letter
                after[to] = min(way, after.get(to, way))
        best = after
    insert()
    return min((best[state] for state in goals if state in best), default=None)


@pytest.mark.parametrize("length", [0, 1, 2, 5, 12, 60])
def test_search_against_all_ways(length):
    random.seed(length)
    for _ in range(100):
        faults = [None, None, "blank", "truncated"]
        turns = [repair.Turn(random.choice("suuaax"), random.choice(faults)) for _ in range(length)]
        bounds = repair.suffix_bounds(turns)
        for entry in range(4):
            for goals in (repair.COMPLETE, (repair.SYSTEM,), (repair.USER,), (repair.ASSISTANT,)):
                assert repair.cheapest_edits(turns, entry, goals, bounds) == plain_edits(turns, entry, goals)


def conversation(number, length):
    rng = random.Random(number)
    said = ["Yes.", "No!", "cut off", " \n", "Why?"] + [f"Answer {n}." for n in range(length)]
    roles = ["system", *["user", "assistant"] * length][rng.randrange(2) :]
    rows = [(number, n + rng.choice((0, 0, 100)), role, rng.choice(said), None, 1) for n, role in enumerate(roles[:length])]
    return [row[:2] + ("user",) + row[3:] if rng.random() < 0.1 else row for row in rows]


def test_conversations_of_any_length_against_all_ways(spark):
    """The longest ones are spread over several tasks and pieces."""
    rows = {number: conversation(number, length) for number, length in enumerate([1, 3, 7, 1500, 8, 900, 2, *[6] * 60])}
    turns = spark.createDataFrame([row for part in rows.values() for row in part], SCHEMA)
    repaired = repair.repair_conversations(turns)
    assert repaired.pieces.filter("conversation = 3").count() > 5
    found = {row.conversation: row for row in repaired.summary.collect()}
    digests = {row.conversation: row.sha256 for row in repair.conversation_digests(repaired).collect()}
    assert len(found) == len(digests) == len(rows)
    for number, part in rows.items():
        part = [dict(zip(("turn", "role", "text"), row[1:4], strict=True)) for row in sorted(part, key=lambda row: row[1])]
        judged = repair.judged(part)
        cost, audit = plain_edits(judged, repair.START, repair.COMPLETE)
        assert (found[number].cost, found[number].audit) == (cost, audit)
        assert found[number].duplicate == sum(turn.fault == "duplicate" for turn in judged)
        numbers = {turn["turn"] for turn in part}
        assert found[number].gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        initials = [turn.initial for turn in judged]
        assert found[number].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        lines = [f"{turn['role']}:{turn['text']}" for turn in repair.edited(part, repair.START, audit)]
        assert digests[number] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 1, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (None, 5, "user", "Who?"),
        (None, 6, "assistant", "Nobody."),
        (2, None, "assistant", "x" * 200000),
    ]
    turns = spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    found = {row.conv_id: row for row in repair.repair_report(turns, ids).collect()}
    assert {key: row.audit for key, row in found.items()} == {1: "DKDI", None: "KK", 2: "D", 3: ""}
    assert (found[1].blank, found[1].duplicate, found[2].truncated, found[3].cost) == (1, 1, 1, 0)
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0
    kept = {(row.role, row.text) for row in repair.repair_conversations(turns).turns().filter("conversation = 1").collect()}
    assert kept == {("user", "Hello."), ("assistant", "")}
