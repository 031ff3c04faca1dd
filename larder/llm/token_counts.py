"""Token counts that follow edits: only the touched parts of a document are encoded again."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.token_ids import Encoder
from larder.llm.word_hashes import slices

EDIT = "struct<start:int,length:int,replacement:string>"
TREE = "array<struct<chars:int,tokens:int>>"
# A space after another character always begins a new piece of the tokenizer's split, whatever surrounds it.
EDGE = re.compile(r"(?<=\S)(?= )")


class TokenTree:
    """A document as leaves of whole pre-tokens under a segment tree of character and token sums.

    Leaves begin at ``EDGE``, so each can be encoded on its own. ``encoded``
    counts the characters encoded since the tree was built. ``known`` holds
    the characters and tokens of each leaf of an earlier tree of the same text,
    which is then not encoded.
    """

    def __init__(self, text: str, encoder: Encoder, leaf_chars: int = 512, known: Sequence[tuple[int, int]] | None = None):
        self.encoder, self.encoded = encoder, 0
        self.leaves, start = [], 0
        while start < len(text):
            if known is not None:
                end = start + known[len(self.leaves)][0]
            else:
                edge = EDGE.search(text, start + leaf_chars)
                end = edge.start() if edge else len(text)
            self.leaves.append(text[start:end])
            start = end
        self.width = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        for place, leaf in enumerate(self.leaves):
            self.sums[self.width + place] = len(leaf), encoder.count(leaf) if known is None else known[place][1]
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_sums(self) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf, from which the tree can be built again without encoding."""
        sums = self.sums[self.width : self.width + len(self.leaves)]
        return [tuple(leaf) for leaf in sums[sums[:, 0] > 0].tolist()]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position where it begins."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if position >= before + self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def _set(self, place: int, text: str, tokens: int) -> None:
        self.leaves[place] = text
        node = self.width + place
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start`` and encode the touched leaves again.

        The part grows over neighbouring leaves until it begins and ends at an
        edge again, since an edit there changes how its surroundings are split.
        """
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        length = min(max(length, 0), size - start)
        if not self.leaves:
            self.leaves = [""]
        first, before = self._find(max(min(start, size - 1), 0))
        last, _ = self._find(max(start + length - 1, min(start, size - 1), 0))
        old = "".join(self.leaves[first : last + 1])
        text = old[: start - before] + replacement + old[start - before + length :]
        while first > 0 and not text.startswith(" "):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and (not text or text[-1].isspace() or not self.leaves[last + 1]):
            last += 1
            text += self.leaves[last]
        self._set(first, text, self.encoder.count(text))
        self.encoded += len(text)
        for place in range(first + 1, last + 1):
            self._set(place, "", 0)


def _counts(batches: Iterator[pa.RecordBatch], encoder: Encoder, leaf_chars: int, keep_trees: bool) -> Iterator[pa.RecordBatch]:
    names = ["tokens_before", "tokens_after", "n_edits", "chars_encoded_again", "chars", "chars_encoded"]
    tree_type = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
    for whole in batches:
        for batch in slices(whole, "text"):
            rows, texts, trees = [], [], []
            columns = [batch.column(name).to_pylist() for name in ("text", "edits", "tree")]
            for text, edits, leaves in zip(*columns, strict=True):
                known = None if leaves is None else [(leaf["chars"], leaf["tokens"]) for leaf in leaves]
                tree = TokenTree(text or "", encoder, leaf_chars, known)
                before = tree.tokens
                edits = [e for e in edits or [] if e and e["start"] is not None]
                # From the end on, so earlier positions stay valid.
                for edit in sorted(edits, key=lambda e: e["start"], reverse=True):
                    tree.edit(edit["start"], edit["length"] or 0, edit["replacement"] or "")
                chars = len(text or "")
                encoded = tree.encoded + (chars if known is None else 0)
                rows.append((before, tree.tokens, len(edits), tree.encoded, chars, encoded))
                if keep_trees:
                    texts.append("".join(tree.leaves))
                    trees.append([dict(zip(("chars", "tokens"), leaf, strict=True)) for leaf in tree.leaf_sums()])
            arrays = [batch.column("id"), *(pa.array(column, pa.int64()) for column in zip(*rows, strict=True))]
            kept = [pa.array(texts, pa.string()), pa.array(trees, tree_type)] * keep_trees
            yield pa.RecordBatch.from_arrays([*arrays, *kept], ["id", *names, *["text", "tree"] * keep_trees])


def count_tokens_after_edits(
    docs: DataFrame,
    encoder: Encoder,
    leaf_chars: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
    edits_column: str = "edits",
    tree_column: str | None = None,
    keep_trees: bool = False,
) -> DataFrame:
    """Token counts of each document before and after its edits.

    ``edits_column`` lists (start, length, replacement) in characters of the
    original text, not overlapping. Returns ``id_column``, ``tokens_before``,
    ``tokens_after``, ``n_edits``, ``chars_encoded_again`` (around the edits),
    ``chars`` and ``chars_encoded`` (in all), one row per input row.

    With ``keep_trees`` the edited ``text`` and its ``tree`` (characters and
    tokens of each leaf) are returned too. Given back as ``tree_column``, the
    next edits encode nothing but their surroundings; a document with a null
    tree is encoded whole.

    Null text is empty; null edits and edits without a start
    are ignored; edits beyond the end of the text apply at its end. Other
    columns are ignored, whatever their names.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.col(edits_column).cast(f"array<{EDIT}>").alias("edits"),
        (F.col(tree_column) if tree_column else F.lit(None)).cast(TREE).alias("tree"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    counts = "tokens_before long, tokens_after long, n_edits long, chars_encoded_again long, chars long, chars_encoded long"
    kept = f", text string, tree {TREE}" if keep_trees else ""
    counted = rows.mapInArrow(
        lambda batches: _counts(batches, encoder, leaf_chars, keep_trees), f"id {id_type}, {counts}{kept}"
    )
    return counted.withColumnRenamed("id", id_column)


def with_replacements(docs: DataFrame, patterns: Sequence[tuple[str, str]], text_column: str = "text") -> DataFrame:
    """Adds ``edits``: every match of each (pattern, replacement) in the text, earlier patterns first.

    A match that overlaps one of an earlier pattern is left out.
    """

    def edits(texts: Iterator) -> Iterator:
        compiled = re.compile("|".join(f"({pattern})" for pattern, _ in patterns))
        for column in texts:
            yield column.map(
                lambda text: [
                    (m.start(), m.end() - m.start(), patterns[m.lastindex - 1][1]) for m in compiled.finditer(text or "")
                ]
            )

    edits.__annotations__ = {"texts": "Iterator[pd.Series]", "return": "Iterator[pd.Series]"}
    found = F.pandas_udf(edits, f"array<{EDIT}>", F.PandasUDFType.SCALAR_ITER)
    return docs.withColumn("edits", found(F.col(text_column)))
