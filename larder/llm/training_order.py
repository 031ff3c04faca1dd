"""Token sequences written in training order: shuffled once by a keyed permutation, then read in sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import small_side, stored, write_bytes
from larder.llm.token_ids import Encoder
from larder.llm.word_hashes import mixed, slices
from larder.session import run_dir

ROUNDS = 4
PARTS = "array<struct<doc_id:long,start:long,length:long>>"
PARTS_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))
# Bytes of sequences that a task shuffles or writes at a time, and how hard they are compressed on the way.
SENT_TOGETHER, WRITTEN_TOGETHER, LEVEL = 64 << 20, 32 << 20, 6
# Above this number of stretches, a task writes several, one after another.
MOST_TASKS = 8192


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each number below ``size`` in a pseudo-random order of all of them, fixed by ``key``.

    A Feistel network permutes the numbers of an even number of bits; a result
    of ``size`` or more goes through it again until it falls below.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    places = numbers.astype(np.uint64)
    walking = np.ones(len(places), bool)
    while walking.any():
        left, right = places[walking] >> half, places[walking] & mask
        for number in range(ROUNDS):
            round_key = mixed(np.array([(key * ROUNDS + number) % 2**64], np.uint64))
            left, right = right, left ^ (mixed(right ^ round_key) & mask)
        places[walking] = (left << half) | right
        walking = places >= size
    return places.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int) -> Iterator[pa.RecordBatch]:
    """A task's documents one after another, each with a closing 0, cut every ``length`` tokens."""
    task, rank = TaskContext.get().partitionId(), 0
    tokens, parts, filled = [], [], 0
    names = ["task", "rank", "ids", "parts"]

    def row() -> tuple:
        ids = np.concatenate(tokens).astype(encoder.id_type)
        return task, rank, np.pad(ids, (0, length - len(ids))).tobytes(), parts

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.binary(), PARTS_TYPE]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for whole in batches:
        for batch in slices(whole, "text"):
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids, start = np.append(encoder.ids(text), 0), 0
                while start < len(ids):
                    piece = ids[start : start + length - filled]
                    tokens.append(piece)
                    parts.append({"doc_id": doc, "start": start, "length": len(piece)})
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        rows.append(row())
                        tokens, parts, filled, rank = [], [], 0, rank + 1
            if rows:
                yield batch_of(rows)
    if filled:
        yield batch_of([row()])


def _stretches(
    batches: Iterator[pa.RecordBatch], size: int, key: int, per_stretch: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Sequences given their slots, those of one stretch of slots compressed together."""

    def sent() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        slots = permuted(table.column("number").to_numpy(), size, key)
        order = np.argsort(slots)
        slots, ids, parts = slots[order], table.column("ids").to_pylist(), table.column("parts").combine_chunks().take(order)
        starts = np.append(np.flatnonzero(np.diff(slots // per_stretch, prepend=-1)), len(slots))
        codec = pa.Codec("zstd", LEVEL)
        blocks = [
            codec.compress(b"".join(ids[place] for place in order[start:end]), asbytes=True)
            for start, end in zip(starts, starts[1:], strict=False)
        ]
        offsets = pa.array(starts, pa.int32())
        columns = [
            pa.array(slots[starts[:-1]] // per_stretch),
            pa.ListArray.from_arrays(offsets, pa.array(slots)),
            pa.array(blocks, pa.binary()),
            pa.ListArray.from_arrays(offsets, parts),
        ]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    waiting, held = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            held += batch.nbytes
        if held >= SENT_TOGETHER:
            yield sent()
            waiting, held = [], 0
    if waiting:
        yield sent()


def _shards(
    batches: Iterator[pa.RecordBatch], per_shard: int, sequence_bytes: int, folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Consecutive slots written as one file a shard; holds one stretch of slots at a time."""

    def written() -> Iterator[pa.RecordBatch]:
        slots = np.concatenate([block.column("slots").flatten().to_numpy() for block in blocks])
        parts = pa.concat_arrays([block.column("parts").flatten() for block in blocks])
        data = b"".join(
            pa.decompress(block.column("ids")[0].as_buffer(), len(block.column("slots")[0]) * sequence_bytes, "zstd", asbytes=True)
            for block in blocks
        )
        sequences, order = np.frombuffer(data, np.uint8).reshape(-1, sequence_bytes), np.argsort(slots)
        for start in range(0, len(order), per_shard):
            places = order[start : start + per_shard]
            shard = int(slots[places[0]]) // per_shard
            path = f"{folder}/shard-{shard:012d}.bin"
            write_bytes(path, sequences[places].tobytes())
            values = [[shard], [shard * per_shard], [len(places)], [sequence_bytes], [path]]
            columns = [pa.array(v, f.type) for v, f in zip(values, schema, strict=False)]
            documents = pa.ListArray.from_arrays(pa.array([0, len(places)], pa.int32()), parts.take(places))
            yield pa.RecordBatch.from_arrays([*columns, documents.cast(schema.field("parts").type)], schema=schema)

    current, blocks = None, []
    for batch in batches:
        for row, stretch in enumerate(batch.column("stretch").to_pylist()):
            if blocks and stretch != current:
                yield from written()
                blocks = []
            current = stretch
            blocks.append(batch.slice(row, 1))
    if blocks:
        yield from written()


def training_shards(
    docs: DataFrame,
    encoder: Encoder,
    key: int = 1,
    sequence_length: int = 1024,
    sequences_per_shard: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All documents as fixed-length token sequences in the order in which training reads them.

    Sequence number n goes to slot ``permuted(n)``. Shard s holds the slots from
    ``s * sequences_per_shard`` on, as a plain file of token ids in a new folder
    under the cluster's shared folder. Ids take two bytes each, little-endian,
    or four if the vocabulary needs them, and every sequence takes ``stride``
    bytes. A reader that stopped at a slot therefore finds the next by
    arithmetic alone; see ``read_sequences``. Another ``key`` gives another order.

    Returns the stored index of the files: ``shard_id``, ``first_slot``,
    ``n_sequences``, ``stride``, ``path`` and ``parts``, for each sequence the
    documents in it, as (doc_id, start in the document's tokens, length). Each document ends with a 0; the last sequence
    of each task is padded with zeros. Null or empty text is the closing 0.
    Repeated rows are written each on their own; an empty table gives no
    shards. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sequences = stored(
        texts.mapInArrow(
            lambda batches: _sequences(batches, encoder, sequence_length), f"task long, rank long, ids binary, parts {PARTS}"
        ),
        "token_sequences",
        "zstd",
        **{"parquet.compression.codec.zstd.level": LEVEL},
    )
    # One row for each task that read documents.
    counts = sequences.groupBy("task").agg(F.count(F.lit(1)).alias("sequences"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("first"))
    size = sequences.count()
    folder = run_dir(docs.sparkSession, "training_shards")
    schema = pa.schema(
        [
            ("shard_id", pa.int64()),
            ("first_slot", pa.int64()),
            ("n_sequences", pa.int64()),
            ("stride", pa.int64()),
            ("path", pa.string()),
            ("parts", pa.list_(PARTS_TYPE)),
        ]
    )
    sent = pa.schema(
        [("stretch", pa.int64()), ("slots", pa.list_(pa.int64())), ("ids", pa.binary()), ("parts", pa.list_(PARTS_TYPE))]
    )
    sequence_bytes = sequence_length * np.dtype(encoder.id_type).itemsize
    # A stretch is a number of whole shards, so that each file is written by one task.
    per_stretch = sequences_per_shard * max(1, WRITTEN_TOGETHER // (sequences_per_shard * sequence_bytes))
    shards = (
        sequences.join(small_side(first, "sequence_offsets"), "task")
        .select((F.col("first") + F.col("rank")).alias("number"), "ids", "parts")
        .mapInArrow(
            lambda batches: _stretches(batches, size, key, per_stretch, sent),
            f"stretch long, slots array<long>, ids binary, parts array<{PARTS}>",
        )
        .repartitionById(min(-(-size // per_stretch), MOST_TASKS) or 1, F.col("stretch").cast("int"))
        .sortWithinPartitions("stretch")
        .mapInArrow(
            lambda batches: _shards(batches, sequences_per_shard, sequence_bytes, folder, schema),
            f"shard_id long, first_slot long, n_sequences long, stride long, path string, parts array<{PARTS}>",
        )
    )
    return stored(shards, "training_shard_index")


def read_sequences(shards: DataFrame, slot: int = 0, sequence_length: int = 1024) -> Iterator[np.ndarray]:
    """The token sequences from ``slot`` on, in training order; opens one file at a time and skips to the slot."""
    left = shards.filter(F.col("first_slot") + F.col("n_sequences") > slot).orderBy("shard_id")
    for shard in left.select("first_slot", "n_sequences", "stride", "path").toLocalIterator():
        files, place = fs.FileSystem.from_uri(shard.path)
        skipped = max(slot - shard.first_slot, 0)
        with files.open_input_file(place) as data:
            data.seek(skipped * shard.stride)
            for _ in range(shard.n_sequences - skipped):
                yield np.frombuffer(data.read(shard.stride), f"<u{shard.stride // sequence_length}")
