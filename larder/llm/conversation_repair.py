"""Repair of chat conversations at the least cost, by depth-first branch and bound.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, the assistant's last. Four edits lead there:
keep a turn (K), give it the role that fits (R), delete it (D) and insert an
empty turn (I).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import small_side, stored
from larder.llm.text import SPACES

START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a role's initial leads to from each state.
FOLLOWING = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The user or assistant turn that fits after each state.
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# A longer stretch of a conversation is repaired in pieces of this size.
PIECE_TURNS, PIECE_CHARS = 256, 1 << 22

TURNS = "array<struct<turn:long,role:string,text:string>>"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@dataclass(frozen=True)
class Turn:
    """What the search needs to know of a turn."""

    initial: str
    fault: str | None

    @property
    def lost(self) -> bool:
        return self.fault in ("blank", "duplicate")

    def moves(self, state: int) -> Iterator[tuple[str, int, int]]:
        """The edits of this turn after ``state``: letter, cost and the state that follows."""
        yield "D", DELETE_COST, state
        if not self.lost:
            left = TRUNCATED_COST if self.fault else 0
            if self.initial in FOLLOWING[state]:
                yield "K", left, FOLLOWING[state][self.initial]
            yield "R", REROLE_COST + left, NEXT_SPEAKER[state]


def judged(turns: Iterable[dict], repeated: Iterable[int] | None = None) -> list[Turn]:
    """Each turn's first fault: no visible character, said before, or no full stop, ``!`` or ``?`` at its end.

    ``repeated`` lists the places of turns said before; without it they are found here.
    """
    said, found = set(), []
    known = None if repeated is None else set(repeated)
    for place, turn in enumerate(turns):
        visible = turn["text"].strip(SPACES)
        before = (turn["role"], turn["text"]) in said if known is None else place in known
        said.add((turn["role"], turn["text"]))
        fault = None if visible[-1:] in (".", "!", "?") else "truncated"
        found.append(Turn(turn["role"][:1], "blank" if not visible else "duplicate" if before else fault))
    return found


def suffix_bounds(turns: list[Turn]) -> list[list[int]]:
    """For each place and state the least cost of the turns from there on, whatever state they end in."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        direct = [min(cost + after[state] for _, cost, state in turn.moves(before)) for before in range(4)]
        once = [min(direct[state], INSERT_COST + direct[NEXT_SPEAKER[state]]) for state in range(4)]
        bounds.append([min(once[state], INSERT_COST + once[NEXT_SPEAKER[state]]) for state in range(4)])
    return bounds[::-1]


def cheapest_edits(turns: list[Turn], entry: int, goals: tuple[int, ...], bounds: list[list[int]]) -> tuple[int, str] | None:
    """The least cost and its edits' letters (of several, the first in the alphabet) from ``entry`` to one of ``goals``.

    Depth first with an explicit stack, the most promising edit first. A branch
    ends where its cost and the bound of what is left exceed the best solution
    so far, where its letters come later at equal cost, or where another
    branch was at the same place and state with less. None if no edits lead there.
    """
    best, reached, stack = None, {}, [(0, entry, 0, "")]
    while stack:
        place, state, cost, audit = stack.pop()
        if best and (cost + bounds[place][state], audit) > (best[0], best[1][: len(audit)]):
            continue
        if (place, state) in reached and reached[place, state] <= (cost, audit):
            continue
        reached[place, state] = cost, audit
        if place == len(turns) and state in goals:
            best = min(best or (cost, audit), (cost, audit))
            continue
        branches = [(INSERT_COST + bounds[place][NEXT_SPEAKER[state]], "I", INSERT_COST, place, NEXT_SPEAKER[state])]
        if place < len(turns):
            moves = turns[place].moves(state)
            branches += [(more + bounds[place + 1][after], letter, more, place + 1, after) for letter, more, after in moves]
        for _, letter, more, following, after in sorted(branches, reverse=True):
            stack.append((following, after, cost + more, audit + letter))
    return best


def edited(turns: list[dict], entry: int, audit: str) -> list[dict]:
    """The turns after the edits."""
    state, place, kept = entry, 0, []
    for letter in audit:
        turn = {"turn": None, "text": ""} if letter == "I" else turns[place]
        place += letter != "I"
        if letter == "K":
            state = FOLLOWING[state][turn["role"][:1]]
            kept.append(turn)
        elif letter != "D":
            state = NEXT_SPEAKER[state]
            kept.append(turn | {"role": NAMES[state]})
    return kept


def _counts(turns: list[dict], found: list[Turn]) -> dict:
    numbers = [turn["turn"] for turn in turns if turn["turn"] is not None]
    initials = [turn.initial for turn in found]
    faults = {name: sum(turn.fault == name for turn in found) for name in ("blank", "duplicate", "truncated")}
    legal = ("su", "ua", "au")
    return faults | {
        "illegal": sum(a + b not in legal for a, b in zip(initials, initials[1:], strict=False)),
        "numbers": [numbers[0], numbers[-1], len(set(numbers))] if numbers else None,
        "initials": [initials[0], initials[-1]],
    }


def _gaps(numbers: list[int] | None) -> int:
    return numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation that lies wholly in the sorted task, repaired; others as pieces still to be repaired."""
    schema = None
    rows, chars = [], 0

    def piece(run: list[dict], whole: bool) -> dict:
        row = {"conversation": run[0]["conversation"], "place": run[0]["place"], "whole": whole}
        turns = [{name: turn[name] for name in ("turn", "role", "text")} for turn in run]
        if whole:
            found = judged(turns)
            cost, audit = cheapest_edits(found, START, COMPLETE, suffix_bounds(found))
            counts = _counts(turns, found)
            row |= counts | {"gaps": _gaps(counts["numbers"]), "cost": cost, "audit": audit}
            turns = edited(turns, START, audit)
        return row | {"turns": turns}

    run, run_chars, opened = [], 0, True
    for batch in batches:
        if schema is None:
            kind = batch.schema.field("conversation").type
            turn = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            schema = pa.schema(
                [("conversation", kind), ("place", pa.int64()), ("whole", pa.bool_())]
                + [(name, pa.int64()) for name in COUNTS]
                + [("audit", pa.string()), ("turns", pa.list_(turn))]
            )
        for row in batch.to_pylist():
            if run and (row["conversation"] != run[0]["conversation"] or len(run) == PIECE_TURNS or run_chars > PIECE_CHARS):
                ended = row["conversation"] != run[0]["conversation"]
                rows.append(piece(run, whole=ended and not opened))
                chars += run_chars
                run, run_chars, opened = [], 0, not ended
                if chars > PIECE_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, chars = [], 0
            run.append(row)
            run_chars += len(row["text"])
    if run:
        yield pa.RecordBatch.from_pylist([*rows, piece(run, whole=False)], schema)


def _options(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Each piece's counts, and its cheapest edits between every two states."""
    for batch in batches:
        for row in batch.to_pylist():
            found = judged(row["turns"], row["repeated"] or [])
            bounds = suffix_bounds(found)
            options = []
            for entry in range(4):
                for end in range(4):
                    if best := cheapest_edits(found, entry, (end,), bounds):
                        options.append({"entry": entry, "end": end, "cost": best[0], "audit": best[1]})
            counts = _counts(row["turns"], found)
            columns = {"conversation": row["conversation"], "place": row["place"], **counts, "options": options}
            yield pa.RecordBatch.from_pylist([columns], _options_schema(batch.schema.field("conversation").type))


def _options_schema(kind: pa.DataType) -> pa.Schema:
    option = pa.struct([("entry", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    counts = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")]
    spans = [("numbers", pa.list_(pa.int64())), ("initials", pa.list_(pa.string())), ("options", pa.list_(option))]
    return pa.schema([("conversation", kind), ("place", pa.int64()), *counts, *spans])


def _joined(pieces: pd.DataFrame) -> pd.DataFrame:
    """One conversation from the options of its pieces: the cheapest way through all of them."""
    pieces = pieces.sort_values("place")
    ways = {START: (0, "", ())}
    total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    numbers, last = None, None
    for piece in pieces.to_dict("records"):
        reached = {}
        for option in piece["options"]:
            if option["entry"] in ways:
                cost, audit, chosen = ways[option["entry"]]
                way = cost + option["cost"], audit + option["audit"], (*chosen, (piece["place"], option["entry"], option["audit"]))
                reached[option["end"]] = min(way, reached.get(option["end"], way))
        ways = reached
        total = {name: count + piece[name] for name, count in total.items()}
        total["illegal"] += last is not None and last + piece["initials"][0] not in ("su", "ua", "au")
        last = piece["initials"][1]
        if piece["numbers"] is not None:
            first, final, distinct = piece["numbers"]
            again = numbers is not None and numbers[1] == first
            numbers = [numbers[0] if numbers else first, final, distinct + (numbers[2] if numbers else 0) - again]
    cost, audit, chosen = min(ways[state] for state in COMPLETE if state in ways)
    choices = [{"place": place, "entry": entry, "audit": part} for place, entry, part in chosen]
    row = {"conversation": pieces["conversation"].iloc[0], **total, "gaps": _gaps(numbers), "cost": cost, "audit": audit}
    return pd.DataFrame([row | {"choices": choices}])[["conversation", *COUNTS, "audit", "choices"]]


def _edited_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [edited(row["turns"], row["entry"], row["audit"]) for row in batch.to_pylist()]
        columns = [batch.column("conversation"), batch.column("place"), pa.array(turns, batch.schema.field("turns").type)]
        yield pa.RecordBatch.from_arrays(columns, ["conversation", "place", "turns"])


@dataclass(frozen=True)
class Repaired:
    """``summary``: one row per conversation. ``pieces``: its repaired turns in order, in one row or more (by ``place``)."""

    summary: DataFrame
    pieces: DataFrame

    def turns(self) -> DataFrame:
        """The repaired turns: conversation, number from 0 within its piece, original turn number, role and text."""
        return self.pieces.select("conversation", "place", F.posexplode("turns").alias("number", "turn")).select(
            "conversation", "place", "number", "turn.*"
        )


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> Repaired:
    """Repair every conversation at the least cost; see the module for what is sound and which edits there are.

    Reads ``turn``, ``role`` and ``text``. Turns are taken by number, nulls
    first, ties in the order of the input. A null role or text counts as one
    space. Blank and repeated turns must go; a turn kept without an end mark
    adds to the cost. A null id is a conversation of its own. Other columns are
    ignored.

    The turns are sorted over all tasks, so a conversation of any length is
    spread over several. One that lies wholly in a task is repaired there. Of
    the others (two a task, and very long ones) each piece is solved for every
    state it can begin and end in, and the cheapest way through the pieces is
    chosen; only these pass through a second round.
    """
    rows = turns.select(
        F.col(id_column).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), F.asc("row")]
    kind = rows.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    found = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conversation", "turn", "role", "text", F.monotonically_increasing_id().alias("place"))
        .mapInArrow(_pieces, f"conversation {kind}, place long, whole boolean, {counts}, audit string, turns {TURNS}"),
        "conversation_pieces",
    )
    whole, pieces = found.filter("whole"), found.filter(~F.col("whole")).select("conversation", "place", "turns")

    said = F.concat_ws("\n", F.to_json(F.struct("conversation")), F.length("said.role"), "said.role", "said.text")
    lines = pieces.select("conversation", "place", F.posexplode("turns").alias("number", "said")).select(
        "place", "number", F.sha2(said, 256).alias("said")
    )
    first = lines.groupBy("said").agg(F.min(F.struct("place", "number")).alias("first"), F.count(F.lit(1)).alias("times"))
    repeated = (
        lines.join(first.filter("times > 1"), "said")
        .filter(F.struct("place", "number") != F.col("first"))
        .groupBy("place")
        .agg(F.collect_list("number").alias("repeated"))
    )
    spans = "numbers array<long>, initials array<string>, options array<struct<entry:long,end:long,cost:long,audit:string>>"
    options = pieces.join(repeated, "place", "left").mapInArrow(
        _options, f"conversation {kind}, place long, blank long, duplicate long, truncated long, illegal long, {spans}"
    )
    joined = stored(
        options.groupBy("conversation").applyInPandas(
            _joined, f"conversation {kind}, {counts}, audit string, choices array<struct<place:long,entry:long,audit:string>>"
        ),
        "conversations_joined",
    )
    choices = small_side(joined.select(F.inline("choices")), "piece_edits", 10_000)
    mended = pieces.join(choices, "place").mapInArrow(_edited_pieces, f"conversation {kind}, place long, turns {TURNS}")
    columns = ["conversation", *COUNTS, "audit"]
    return Repaired(
        whole.select(*columns).union(joined.select(*columns)),
        whole.select("conversation", "place", "turns", "whole").union(mended.withColumn("whole", F.lit(False))),
    )


def _streamed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; no more than a batch is held."""
    digest, current, begun, kind = None, None, False, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conversation", "sha256"])

    for batch in batches:
        kind = batch.schema.field("conversation").type
        for conversation, text in zip(*(batch.column(name).to_pylist() for name in ("conversation", "text")), strict=True):
            if digest is None or conversation != current:
                if digest:
                    yield row()
                digest, current, begun = hashlib.sha256(), conversation, False
            if text is not None:
                digest.update(("\n" * begun + text).encode())
                begun = True
    if digest:
        yield row()


def conversation_digests(repaired: Repaired) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``.

    Those in one piece are digested where they are. The pieces of the others
    pass in order through one task per conversation, since the digest depends on their order.
    """
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    text = F.when(F.size("turns") > 0, F.array_join(lines, "\n"))
    pieces = repaired.pieces.select("conversation", "place", "whole", text.alias("text"))
    kind = pieces.schema["conversation"].dataType.simpleString()
    whole = pieces.filter("whole").select("conversation", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    others = (
        pieces.filter(~F.col("whole"))
        .select("conversation", "place", "text")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "place")
        .mapInArrow(_streamed_digests, f"conversation {kind}, sha256 string")
    )
    return whole.union(others)


def repair_report(turns: DataFrame, conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults, cost, edits and digest of every conversation, also of those in ``conversations`` without a turn left.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` counts neighbouring turns whose roles can't follow each other.
    """
    repaired = repair_conversations(turns, id_column)
    ids = conversations.select(F.col(id_column).alias("id")).distinct()
    digests = conversation_digests(repaired).withColumnRenamed("conversation", "digested")
    found = repaired.summary.join(digests, F.col("conversation").eqNullSafe(F.col("digested")))
    return ids.join(found, F.col("id").eqNullSafe(F.col("conversation")), "left").select(
        F.col("id").alias(id_column),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
