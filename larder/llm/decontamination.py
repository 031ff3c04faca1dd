"""Verbatim benchmark passages in training documents, found with suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.llm.word_hashes import LETTERS_AND_DIGITS, slices, word_hashes

SPAN = "struct<item_id:string,item_start:int,start:int,length:int>"


class _Items:
    """A block of benchmark items as word numbers, with every suffix that can begin a match."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        hashes, bounds = word_hashes(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        self.ids, self.window = np.array(ids, object), window
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        sizes = np.diff(bounds)
        item = np.repeat(np.arange(len(ids)), sizes)
        start = np.arange(len(hashes)) - bounds[:-1][item]
        length = np.minimum(sizes, window)[item]
        full = start + length <= sizes[item]
        self.item, self.start, self.length = item[full], start[full], length[full]
        self.keys = _keys(numbers, np.flatnonzero(full), window, self.length)
        self.shortest = int(self.length.min()) if len(self.length) else 0

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the items' vocabulary, from 1; 0 for other words."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == words, place + 1, 0)


def _keys(numbers: np.ndarray, starts: np.ndarray, window: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """The first ``window`` word numbers of each suffix as bytes whose order is the order of the suffixes."""
    padded = np.append(numbers, np.zeros(window, numbers.dtype)).astype(">u4")
    rows = padded[starts[:, None] + np.arange(window)]
    if lengths is not None:
        rows[np.arange(window) >= lengths[:, None]] = 0
    return np.ascontiguousarray(rows).view(f"S{4 * window}").ravel()


def _matches(words: np.ndarray, bounds: np.ndarray, items: _Items) -> tuple[np.ndarray, ...]:
    """Document word position, item suffix number of every occurrence of an item window."""
    numbers = items.numbers(words)
    # Words that no item has end every match, so only suffixes far enough from one go into the array.
    stops = np.flatnonzero(numbers == 0)
    limits = np.sort(np.append(stops, bounds[1:]))
    room = limits[np.searchsorted(limits, np.arange(len(words)), side="right")] - np.arange(len(words))
    suffixes = np.flatnonzero((room >= items.shortest) & (numbers > 0))
    room = np.minimum(room[suffixes], items.window)
    keys = _keys(numbers, suffixes, items.window, room)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    # A window of all words matches one key; a shorter item matches every key that begins with it.
    upper = items.keys.copy().view(np.uint8).reshape(len(items.keys), -1)
    upper[np.arange(upper.shape[1]) >= 4 * items.length[:, None]] = 255
    low = np.searchsorted(keys, items.keys, side="left")
    high = np.searchsorted(keys, upper.view(keys.dtype).ravel(), side="right")
    found = high - low
    suffix = np.repeat(np.arange(len(found)), found)
    place = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    return suffixes[place], suffix


def _longest(positions: np.ndarray, suffix: np.ndarray, items: _Items) -> np.ndarray:
    """Windows on one diagonal of document and item joined into the longest matches: columns item, item start, start, length."""
    item, start, length = items.item[suffix], items.start[suffix], items.length[suffix]
    order = np.lexsort((positions, positions - start, item))
    item, start, length, positions = item[order], start[order], length[order], positions[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(positions) != 1) | (np.diff(start) != 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(order))[1:] - 1
    ends = positions[last] + length[last]
    return np.stack([item[first], start[first], positions[first], ends - positions[first]], axis=1)


def _spans(batches: Iterator[pa.RecordBatch], items: _Items) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words, bounds = word_hashes(batch.column("text"), LETTERS_AND_DIGITS)
            spans = batch.column("spans").to_pylist()
            if len(words) and len(items.keys):
                longest = _longest(*_matches(words, bounds, items), items)
                document = np.searchsorted(bounds, longest[:, 2], side="right") - 1
                for row, (item, item_start, start, length) in zip(document, longest.tolist(), strict=True):
                    entry = (items.ids[item], item_start, start - int(bounds[row]), length)
                    spans[row].append(dict(zip(("item_id", "item_start", "start", "length"), entry, strict=True)))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array(np.diff(bounds), pa.int64())
            columns["spans"] = pa.array(spans, batch.schema.field("spans").type)
            yield pa.RecordBatch.from_pydict(columns)


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, block_chars: int) -> Iterator[tuple[list, list]]:
    ids, texts, size, blocks = [], [], 0, 0
    for row in benchmark.select(F.col(item_column).cast("string"), text_column).toLocalIterator():
        if row[0] is None or row[1] is None:
            continue
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_chars:
            yield ids, texts
            ids, texts, size, blocks = [], [], 0, blocks + 1
    if ids or not blocks:
        yield ids, texts


def covered_words(spans: Column) -> Column:
    """Words inside at least one of the spans."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))))
    return F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (
                done["words"]
                + F.greatest(span["start"] + span["length"] - F.greatest(span["start"], done["end"]), F.lit(0))
            ).alias("words"),
            F.greatest(done["end"], span["start"] + span["length"]).alias("end"),
        ),
        lambda done: done["words"],
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_chars: int = 8_000_000,
) -> DataFrame:
    """The longest verbatim benchmark passages of at least ``window`` words in each document.

    Each task sorts the suffixes of its documents' words, a megabyte of text at
    a time, and looks every suffix of the benchmark items up in them by binary
    search. Neighbouring windows join into the longest match. An item of fewer
    than ``window`` words matches as a whole. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z in lower case.

    Benchmark items reach the tasks in blocks of about ``block_chars``
    characters, one stored pass over the documents for each, so the driver and
    the tasks never hold more than a block.

    Returns ``id_column``, ``n_words``, ``spans`` (item id, first word in the
    item, first word in the document, length in words) and ``n_hit``, the words
    inside spans; one row per input row, repeated rows and null ids included.
    Null or empty text has no words. Items with a null id or text are ignored.
    """
    found = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{SPAN}>").alias("spans"),
    )
    for number, (ids, texts) in enumerate(_blocks(benchmark, item_column, item_text_column, block_chars)):
        if number:
            # Ends the pass of the block before, which would otherwise stay in memory beside this one.
            found = stored(found, "benchmark_spans")
        items = _Items(ids, texts, window)
        found = found.mapInArrow(lambda batches, items=items: _spans(batches, items), found.schema)
    return found.select(F.col("id").alias(id_column), "n_words", "spans", covered_words("spans").cast("long").alias("n_hit"))
