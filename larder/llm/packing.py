"""Harmonic packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import small_side, stored
from larder.llm.token_ids import Encoder
from larder.llm.word_hashes import slices

# Tokens of padding that one more cut in a document is worth.
CUT_COST = 4


@lru_cache(maxsize=4)
def size_classes(capacity: int) -> tuple[int, ...]:
    """Pieces per sequence in each class: 1 to 8, then four steps to each doubling, up to the capacity."""
    doublings = (2**power for power in range(capacity.bit_length()))
    counts = {1, 2, 3, *(step * part for step in doublings for part in range(4, 8))}
    return tuple(sorted({count for count in counts if count < capacity} | {capacity}))


@lru_cache(maxsize=4)
def cut_plans(capacity: int) -> tuple[tuple[tuple[int, int], ...], ...]:
    """For each remainder of fewer than ``capacity`` tokens, its pieces as (length, pieces per sequence).

    A piece of a class may take up to a fixed share of a sequence, the capacity
    divided by the class's count. A remainder either joins the class whose
    share it nearly fills or gives up a piece that fills a smaller share
    exactly, whichever costs less padding and fewer cuts.
    """
    shares = [(capacity // count, count) for count in size_classes(capacity)]
    costs, plans = [0.0], [()]
    for length in range(1, capacity):
        share, count = min(pair for pair in shares if pair[0] >= length)
        best = (share - length, ((length, count),))
        for share, count in shares:
            if share < length:
                cost = costs[length - share] + CUT_COST
                best = min(best, (cost, ((share, count), *plans[length - share])))
        costs.append(best[0])
        plans.append(best[1])
    return tuple(plans)


def _pieces(batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    task, plans, ranks = TaskContext.get().partitionId(), cut_plans(capacity), {}
    for whole in batches:
        for batch in slices(whole, "text"):
            rows, tokens = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.ids(text), 0).astype("<u4")
                start = 0
                for length, count in ((capacity, 1),) * (len(ids) // capacity) + plans[len(ids) % capacity]:
                    rank = ranks[count] = ranks.get(count, -1) + 1
                    piece = ids[start : start + length]
                    rows.append((doc, start, length, zlib.crc32(piece), len(ids), count, task, rank))
                    tokens.append(piece)
                    start += length
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "per_sequence", "task", "rank"]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            if keep_ids:
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens).astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)


def _fill(rest: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Largest first, each piece into the first sequence with room."""
    rest = rest.sort_values(["length", "id", "start"], ascending=[False, True, True], ignore_index=True)
    room, chosen = [], []
    for length in rest["length"]:
        place = next((i for i, free in enumerate(room) if free >= length), len(room))
        if place == len(room):
            room.append(capacity)
        room[place] -= length
        chosen.append(-1 - place)
    return rest.assign(sequence_id=np.array(chosen, np.int64))[["task", "per_sequence", "rank", "sequence_id"]]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut documents into pieces and give every piece its sequence of at most ``capacity`` tokens.

    A document is its token ids and a closing 0. Piece sizes fall into classes
    of capacity / 1, / 2, / 3 ...; a sequence of a class holds that many pieces,
    so a piece's number within its class gives its sequence without comparing
    it with others. Each task numbers its own pieces, and the tasks' counts
    place them behind one another. Only the last, unfinished sequence of each
    class is packed piece by piece: fewer pieces than ``size_classes`` add up
    to, whatever the input.

    Returns per piece ``id_column``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and, with
    ``keep_ids``, ``ids``. Null or empty text is the closing 0 alone. Ids are
    whole numbers or null; repeated rows are packed each on their own. Other
    columns are ignored, whatever their names.
    """
    fields = "id long, start long, length long, ids_crc32 long, doc_tokens long, per_sequence long, task long, rank long"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = stored(
        texts.mapInArrow(
            lambda batches: _pieces(batches, encoder, capacity, keep_ids), fields + (", ids array<int>" if keep_ids else "")
        ),
        "token_pieces",
    )
    counts = pieces.groupBy("per_sequence", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("per_sequence").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "per_sequence",
        "task",
        F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("offset"),
        F.sum("pieces").over(Window.partitionBy("per_sequence")).alias("class_pieces"),
    )
    number = F.col("rank") + F.col("offset")
    finished = F.col("class_pieces") - F.col("class_pieces") % F.col("per_sequence")
    placed = pieces.join(small_side(offsets, "piece_offsets"), ["per_sequence", "task"]).withColumns(
        {
            "sequence_id": F.floor(number / F.col("per_sequence")) * (capacity + 1) + F.col("per_sequence"),
            "in_full_sequence": number < finished,
        }
    )
    rest = (
        placed.filter(~F.col("in_full_sequence"))
        .select("in_full_sequence", "id", "start", "length", "task", "per_sequence", "rank")
        .groupBy("in_full_sequence")
        .applyInPandas(
            lambda rows: _fill(rows, capacity), "task long, per_sequence long, rank long, sequence_id long"
        )
        .withColumnRenamed("sequence_id", "rest_sequence")
    )
    result = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id"] + ["ids"] * keep_ids
    # Small whatever the input, so the token ids stay where they are.
    return (
        placed.join(F.broadcast(rest), ["task", "per_sequence", "rank"], "left")
        .withColumn("sequence_id", F.coalesce("rest_sequence", "sequence_id"))
        .select(F.col("id").alias(id_column), *result)
    )


def with_offsets(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Adds each piece's ``offset``: the tokens before it in its sequence."""
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_column, "start", "ids_crc32")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per sequence: its token ids, without padding, and the documents they come from."""
    entry = F.struct(F.col(id_column).alias("doc_id"), "start", "length", "ids")
    ordered = F.sort_array(F.collect_list(entry))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.transform("pieces", lambda p: p.dropFields("ids")).alias("pieces"),
        )
    )
