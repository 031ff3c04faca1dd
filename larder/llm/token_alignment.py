"""Links between the tokens that two tokenizers make of the same texts, by products of sparse incidence matrices.

Both tokenizers cut a text's bytes into tokens. Each gives a matrix with a row
per token and a one for every byte that it covers. Row products of the two
matrices give each pair of tokens that overlap, with the bytes they share.
Where tokens of both end at the same byte, a group ends. Matrices of tokens and
groups give the pairs of tokens in the same group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import small_side, stored
from larder.llm.token_ids import Encoder, PieceEncoder
from larder.llm.word_hashes import slices

# Ones of an incidence matrix that are expanded at a time.
MOST_ONES = 1 << 21


@dataclass(frozen=True)
class Incidence:
    """A matrix of zeros and ones in compressed rows: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``, rising."""

    starts: np.ndarray
    columns: np.ndarray

    @staticmethod
    def of_spans(begins: np.ndarray, ends: np.ndarray) -> Incidence:
        """Rows with ones from ``begins`` up to ``ends``."""
        starts = np.concatenate([[0], np.cumsum(ends - begins)])
        return Incidence(starts, np.arange(starts[-1]) + np.repeat(begins - starts[:-1], ends - begins))

    def transposed(self, width: int) -> Incidence:
        """The columns as rows; ``width`` is their number."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")])


def row_products(first: Incidence, second: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of the product of two matrices that isn't zero.

    Row by row (Gustavson, 1978): each one of a row of ``first`` adds that row
    of ``second`` which its column names. Spans and groups keep their order, so
    equal places of the product follow each other and are added up as runs.
    """
    sizes = np.diff(second.starts)[first.columns]
    rows = np.repeat(np.repeat(np.arange(len(first.starts) - 1), np.diff(first.starts)), sizes)
    begins = np.cumsum(sizes) - sizes
    columns = second.columns[np.arange(len(rows)) + np.repeat(second.starts[first.columns] - begins, sizes)]
    if not len(rows):
        return rows, columns, rows
    new = np.flatnonzero(np.concatenate([[True], (np.diff(rows) != 0) | (np.diff(columns) != 0)]))
    return rows[new], columns[new], np.diff(np.append(new, len(rows)))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of tokens that overlap (places in both lists) and the bytes they share, in blocks of bounded size.

    Tokens follow each other without a gap from byte 0 to the ends given. Each
    block has whole tokens of the first list, so no pair is given twice.
    """
    first = 0
    while first < len(a_ends):
        start = int(a_ends[first - 1]) if first else 0
        past = max(int(np.searchsorted(a_ends, start + MOST_ONES, "right")), first + 1)
        end = int(a_ends[past - 1])
        rows = Incidence.of_spans(np.append(start, a_ends[first : past - 1]) - start, a_ends[first:past] - start)
        low, high = np.searchsorted(b_ends, start, "right"), np.searchsorted(b_ends, end, "left") + 1
        inside = np.minimum(b_ends[low:high], end) - start
        others = Incidence.of_spans(np.append(0, inside[:-1]), inside)
        a, b, shared = row_products(rows, others.transposed(end - start))
        yield a + first, b + low, shared
        first = past


def shared_groups(a_groups: np.ndarray, b_groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of tokens in the same group (places in both lists), one first token or more at a time."""
    if not len(a_groups):
        return
    count = int(a_groups[-1]) + 1
    members = Incidence.of_spans(b_groups, b_groups + 1).transposed(count)
    links = np.cumsum(np.diff(members.starts)[a_groups])
    edges = np.searchsorted(links, np.arange(0, links[-1], MOST_ONES), "left")
    for low, high in zip(edges, [*edges[1:], len(a_groups)], strict=True):
        if high > low:
            rows, columns, _ = row_products(Incidence.of_spans(a_groups[low:high], a_groups[low:high] + 1), members)
            yield rows + low, columns


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of every token id, their lengths, and the ids as decimal digits."""

    tokens: list[bytes]
    lengths: np.ndarray
    digits: np.ndarray
    n_digits: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> Vocabulary:
        names = np.array([str(token) for token in range(len(tokens))], "S")
        digits = np.zeros((len(names), names.itemsize + 1), np.uint8)
        digits[:, :-1] = names.view(np.uint8).reshape(len(names), -1)
        return Vocabulary(tokens, np.array([len(token) for token in tokens]), digits, np.char.str_len(names))

    def joined(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Aligner:
    """Tokens of both tokenizers for a text, and how they align."""

    def __init__(self, first: Encoder, second: PieceEncoder):
        self.first, self.second = first, second
        self.a, self.b = Vocabulary.of(first.token_bytes()), Vocabulary.of(second.token_bytes())

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text; none where a tokenizer doesn't keep every byte."""
        whole = b" " + (text or "").encode(errors="replace")
        if len(whole) > 1:
            ids = self.first.ids(f" {text}", special=False), self.second.ids(text)
            # Tokens of the first kind are cut from the bytes themselves, so only the second can change any.
            if self.a.lengths[ids[0]].sum() == len(whole) and self.b.joined(ids[1]) == whole:
                return ids
        return np.empty(0, np.uint32), np.empty(0, np.uint32)

    def group_text(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> bytes:
        """The groups' ids as ``a1,a2|b1;a3|b2,b3``."""
        parts, width = [], max(self.a.digits.shape[1], self.b.digits.shape[1])
        for vocabulary, ids, groups, last in ((self.a, a, a_groups, b"|"), (self.b, b, b_groups, b";")):
            digits = np.zeros((len(ids), width), np.uint8)
            digits[:, : vocabulary.digits.shape[1]] = vocabulary.digits[ids]
            closes = np.append(np.diff(groups) != 0, True)
            digits[np.arange(len(ids)), vocabulary.n_digits[ids]] = np.where(closes, last[0], ord(","))
            parts.append(digits)
        order = np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")
        digits = np.concatenate(parts)[order]
        return digits[digits > 0][:-1].tobytes()

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The byte where each token ends, and the number of the group it lies in."""
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        if not len(a):
            return a_ends, b_ends, a_ends, b_ends
        met = np.searchsorted(b_ends, a_ends)
        a_closes = b_ends[met] == a_ends
        b_closes = np.zeros(len(b), bool)
        b_closes[met[a_closes]] = True
        return a_ends, b_ends, np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes


def _aligned(batches: Iterator[pa.RecordBatch], first: Encoder, second: PieceEncoder) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(first, second)
    width = len(aligner.b.tokens)
    for whole in batches:
        for batch in slices(whole, "text"):
            rows, pairs, times, offsets = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
            for text in batch.column("text"):
                a, b = aligner.tokens(text.as_py())
                if len(a):
                    a_ends, b_ends, a_groups, b_groups = aligner.groups(a, b)
                    linked, overlapping = [], 0
                    for x, y, _ in overlaps(a_ends, b_ends):
                        overlapping += len(x)
                        together = a_ends[x] == b_ends[y]
                        linked.append(a[x[together]].astype(np.int64) * width + b[y[together]])
                    linked = np.concatenate(linked)
                    digest = hashlib.sha256(aligner.group_text(a, b, a_groups, b_groups)).hexdigest()
                    rows.append((len(a), len(b), int(a_groups[-1]) + 1, len(linked), overlapping, digest))
                    found, count = np.unique(linked, return_counts=True)
                    pairs.append(found)
                    times.append(count)
                    offsets.append(offsets[-1] + len(found))
                else:
                    rows.append((0, 0, 0, 0, 0, ""))
                    offsets.append(offsets[-1])
            *counts, digests = zip(*rows, strict=True)
            codes = np.concatenate(pairs)
            struct = pa.StructArray.from_arrays(
                [pa.array((codes // width).astype(np.int32)), pa.array((codes % width).astype(np.int32)), pa.array(np.concatenate(times))],
                ["a", "b", "links"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("id"),
                    *[pa.array(column, pa.int64()) for column in counts],
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct),
                ],
                ["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_overlaps", "groups_sha256", "pairs"],
            )


def align_tokens(
    docs: DataFrame, first: Encoder, second: PieceEncoder, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers align in each text, and how usual the links between them are in all texts.

    Tokens are linked when they end at the same byte. The count of a pair of ids
    is the number of such links in all rows. Per row: ``n_a`` and ``n_b``
    (tokens), ``n_groups`` (stretches between bytes where tokens of both end),
    ``n_links``, ``n_best`` (links with the highest count of their second id,
    ties included), ``count_sum`` (over links), ``groups_sha256`` (of the ids as
    ``a1,a2|b1;a3|b2``) and ``n_overlaps`` (pairs that share a byte).

    Texts are encoded once, with a space before them; the links of each row are
    stored as distinct pairs, and joined with the counts of all pairs. That
    table is broadcast up to a checked size. Null and empty texts, and texts
    of which a tokenizer changes bytes, have no tokens: zeros and an empty
    digest. Rows are kept as they are, also with null or repeated ids; other
    columns are ignored, whatever their names.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, n_overlaps long"
    aligned = stored(
        texts.mapInArrow(
            lambda batches: _aligned(batches, first, second),
            f"row long, id {id_type}, {counts}, groups_sha256 string, pairs array<struct<a:int,b:int,links:long>>",
        ),
        "aligned_tokens",
        compression="zstd",
    )
    pairs = aligned.select("row", F.inline("pairs"))
    totals = pairs.groupBy("a", "b").agg(F.sum("links").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    usual = small_side(totals.select("a", "b", "count", (F.col("count") == highest).alias("best")), "token_pairs", 1_000_000)
    per_row = (
        pairs.join(usual, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.col("links") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"))
    )
    return aligned.join(per_row, "row", "left").select(
        F.col("id").alias(id_column),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
        "n_overlaps",
    )


def _link_rows(batches: Iterator[pa.RecordBatch], first: Encoder, second: PieceEncoder, grouped: bool) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(first, second)
    for batch in batches:
        for name, text in zip(batch.column("id"), batch.column("text"), strict=True):
            a, b = aligner.tokens(text.as_py())
            a_ends, b_ends, a_groups, b_groups = aligner.groups(a, b)
            for x, y, *_ in shared_groups(a_groups, b_groups) if grouped else overlaps(a_ends, b_ends):
                columns = [pa.array(values, pa.int64()) for values in (x, y, a[x], b[y])]
                ids = pa.array([name.as_py()] * len(x), batch.schema.field("id").type)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "a_place", "b_place", "a", "b"])


def token_links(
    docs: DataFrame,
    first: Encoder,
    second: PieceEncoder,
    grouped: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per pair of tokens that overlap, or with ``grouped`` that lie in the same group.

    ``a_place`` and ``b_place`` number the tokens of the text from 0, ``a`` and
    ``b`` are their ids. Texts without tokens (see ``align_tokens``) give no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(
        lambda batches: _link_rows(batches, first, second, grouped), f"id {id_type}, a_place long, b_place long, a long, b long"
    )
    return rows.withColumnRenamed("id", id_column)
