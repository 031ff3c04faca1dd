"""Document scores from a small language model that predicts each word from the words on both sides.

A prediction takes three steps: a group of token ids, an id in the group, and a
word among those with that id. A network makes the first two choices from the
neighbours; the last follows from how often each word occurs in the corpus. So
every distinct word has a chance of its own, while the network stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.llm.word_hashes import BETWEEN_SPACES, mixed, slices, word_hashes


@dataclass(frozen=True)
class Shape:
    """Size and training of the model.

    groups, members: there are ``groups * members`` token ids. The most frequent words have half of them,
        one each; the other words share the rest by hash.
    width: size of the hidden vector.
    reach: words on each side that a prediction sees.
    rounds: passes over the corpus; each word is predicted, and learnt from, in one of them.
        After each pass the tasks' models are averaged.
    listed: every task knows the counts of words that make up more than one in this many; there are fewer
        than ``listed`` of them. The counts of the others are joined.
    """

    groups: int = 16
    members: int = 32
    width: int = 24
    reach: int = 2
    rounds: int = 2
    rate: float = 0.1
    block: int = 2048
    listed: int = 1_000_000

    @property
    def ids(self) -> int:
        return self.groups * self.members

    def parts(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context vectors for each place and id, output vectors and output offsets, as views of one vector.

        The outputs are those of the groups, then those of the ids.
        """
        inputs = 2 * self.reach * (self.ids + 1) * self.width
        outputs = inputs + (self.groups + self.ids) * self.width
        return (
            values[:inputs].reshape(2 * self.reach, self.ids + 1, self.width),
            values[inputs:outputs].reshape(self.groups + self.ids, self.width),
            values[outputs:],
        )

    def start(self) -> np.ndarray:
        outputs = self.groups + self.ids
        size = (2 * self.reach * (self.ids + 1) + outputs) * self.width + outputs
        values = np.random.default_rng(3).normal(0, 0.1, size).astype(np.float32)
        self.parts(values)[2][:] = 0
        return values


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the counted words.

    own: hashes of the words with an id of their own, in the order of these ids.
    listed, log_counts: hashes of the frequent words, and the logarithms of their counts.
    log_totals: logarithm of the count of all words of each id, an unseen one included where ids are shared.
    """

    own: pd.Index
    listed: pd.Index
    log_counts: np.ndarray
    log_totals: np.ndarray

    def ids(self, words: np.ndarray) -> np.ndarray:
        place = self.own.get_indexer(words)
        shared = len(self.log_totals) // 2
        return np.where(place >= 0, place, shared + words % (len(self.log_totals) - shared))


@dataclass(frozen=True)
class Model:
    """A trained network, and the words it was trained on with their counts (``word``, ``count``)."""

    shape: Shape
    values: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes as Spark's signed longs, and each text's bounds."""
    words, bounds = word_hashes(texts, BETWEEN_SPACES)
    return words.view(np.int64), bounds


def _count(batches: Iterator[pa.RecordBatch], most_words: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Distinct words and their counts, for every ``most_words`` words or so."""

    def counted():
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "count"])

    held = []
    for whole in batches:
        for batch in slices(whole, "text"):
            held.append(_hashes(batch.column("text"))[0])
            if sum(map(len, held)) >= most_words:
                yield counted()
                held = []
    if held:
        yield counted()


def count_words(texts: DataFrame, shape: Shape) -> tuple[DataFrame, Vocabulary]:
    """Counts of all distinct words of ``text``, and what every task has to know of them."""
    counts = stored(
        texts.mapInArrow(_count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    shared = shape.ids // 2
    totals = np.zeros(shape.ids)
    for row in counts.groupBy(F.pmod("word", F.lit(shape.ids - shared)).alias("id")).agg(F.sum("count").alias("count")).collect():
        totals[shared + row["id"]] = row["count"]
    listed = counts.filter(F.col("count") * shape.listed > int(totals.sum())).toPandas().sort_values("word")
    words, times = listed["word"].to_numpy(np.int64), listed["count"].to_numpy(np.int64)
    most = np.sort(np.argsort(-times, kind="stable")[:shared])
    np.subtract.at(totals, shared + words[most] % (shape.ids - shared), times[most])
    totals[shared:] += 1
    totals[: len(most)] = times[most]
    return counts, Vocabulary(pd.Index(words[most]), pd.Index(words), np.log(times), np.log(np.maximum(totals, 1)))


@dataclass(frozen=True)
class _Words:
    """The words of some texts in order: their hashes, each text's bounds, and ids with room between the texts.

    ``spaced[places]`` are the words' ids. Whatever lies beyond a word's text has the id ``shape.ids``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    spaced: np.ndarray
    places: np.ndarray

    def blocks(self, chosen: np.ndarray, shape: Shape) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of ``chosen`` words: which they are, in order of their ids, these ids, and those around each."""
        steps = np.array([[step] for step in range(-shape.reach, shape.reach + 1) if step])
        for start in range(0, len(chosen), shape.block):
            block = chosen[start : start + shape.block]
            block = block[np.argsort(self.spaced[self.places[block]].astype(np.int16), kind="stable")]
            places = self.places[block]
            yield block, self.spaced[places], self.spaced[places + steps]


def _words(texts: pa.Array, shape: Shape, vocabulary: Vocabulary) -> _Words:
    hashes, bounds = _hashes(texts)
    places = np.arange(len(hashes)) + np.repeat(np.arange(1, len(bounds)) * shape.reach, np.diff(bounds))
    spaced = np.full(len(hashes) + len(bounds) * shape.reach, shape.ids)
    spaced[places] = vocabulary.ids(hashes)
    return _Words(hashes, bounds, spaced, places)


def _hidden(around: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    total = inputs[0].take(around[0], axis=0)
    for context, ids in zip(inputs[1:], around[1:], strict=True):
        total += context.take(ids, axis=0)
    return np.tanh(total, out=total)


def _choices(ids: np.ndarray, shape: Shape) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The choices that lead to the sorted ``ids``: the predictions that make one, the outputs to choose from, the right ones."""
    group, member = np.divmod(ids, shape.members)
    yield slice(0, len(ids)), slice(0, shape.groups), group
    bounds = np.searchsorted(group, np.arange(shape.groups + 1))
    for number, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end > start:
            first = shape.groups + number * shape.members
            yield slice(start, end), slice(first, first + shape.members), member[start:end]


def _scores(hidden: np.ndarray, outputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each output and a column for each prediction, whose highest score is 0; the chances are as their exponentials."""
    scores = outputs @ hidden.T
    scores += offsets[:, None]
    scores -= scores.max(axis=0)
    return scores


def _learn(
    batches: Iterator[pa.RecordBatch], shape: Shape, vocabulary: Vocabulary, values: np.ndarray, number: int
) -> Iterator[pa.RecordBatch]:
    """Gradient steps over the words of a task's documents that pass ``number`` predicts; gives the task's model and its word count."""
    values, seen = values.copy(), 0
    inputs, outputs, offsets = shape.parts(values)
    squares = np.full(len(values), 1e-2, np.float32)
    gradient = np.zeros(len(values), np.float32)
    by_input, by_output, by_offset = shape.parts(gradient)
    numbers = np.arange((shape.ids + 1) * shape.width).reshape(-1, shape.width)
    for whole in batches:
        for batch in slices(whole, "text"):
            words = _words(batch.column("text"), shape, vocabulary)
            # The place in the text, not in the batch: batches may be cut differently in each pass.
            places = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
            chosen = np.flatnonzero(mixed((words.hashes + places).view(np.uint64)) % np.uint64(shape.rounds) == number)
            for _, ids, around in words.blocks(chosen, shape):
                hidden = _hidden(around, inputs)
                back = np.zeros_like(hidden)
                gradient[:] = 0
                for which, among, right in _choices(ids, shape):
                    error = _scores(hidden[which], outputs[among], offsets[among])
                    np.exp(error, out=error)
                    error /= error.sum(axis=0)
                    error[right, np.arange(len(right))] -= 1
                    error /= len(ids)
                    by_output[among], by_offset[among] = error @ hidden[which], error.sum(axis=1)
                    back[which] += error.T @ outputs[among]
                back *= 1 - hidden**2
                # Single numbers are summed by place much faster than whole rows.
                back = back.astype(float).reshape(-1)
                for context, near in zip(by_input, around, strict=True):
                    context[:] = np.bincount(numbers.take(near, axis=0).reshape(-1), back, numbers.size).reshape(numbers.shape)
                squares += gradient**2
                values -= shape.rate * gradient / np.sqrt(squares)
                seen += len(ids)
    if seen:
        yield pa.RecordBatch.from_pydict({"words": pa.array([seen], pa.int64()), "model": pa.array([values.tolist()], pa.list_(pa.float32()))})


def train(docs: DataFrame, shape: Shape = Shape(), text_column: str = "text") -> Model:
    """Train on all documents: each task learns from its own, then the models are averaged by word count.

    The averages are sums per model value over all tasks, so only one finished
    network, whatever the number of documents, reaches the driver. The word
    counts grow with the corpus and stay in a stored table.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    counts, vocabulary = count_words(texts, shape)
    values = shape.start()
    for number in range(shape.rounds):
        learnt = texts.mapInArrow(
            lambda batches, values=values, number=number: _learn(batches, shape, vocabulary, values, number),
            "words long, model array<float>",
        )
        summed = (
            learnt.select("words", F.posexplode("model").alias("place", "value"))
            .groupBy("place")
            .agg((F.sum(F.col("value") * F.col("words")) / F.sum("words")).alias("value"))
            .toPandas()
        )
        if len(summed):
            values = values.copy()
            values[summed["place"].to_numpy()] = summed["value"].to_numpy(np.float32)
    return Model(shape, values, vocabulary, counts)


def _score(batches: Iterator[pa.RecordBatch], shape: Shape, vocabulary: Vocabulary, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of log-probabilities, still without the log counts of the words in ``unlisted``."""
    inputs, outputs, offsets = shape.parts(values)
    for whole in batches:
        for batch in slices(whole, "text"):
            words = _words(batch.column("text"), shape, vocabulary)
            place = vocabulary.listed.get_indexer(words.hashes)
            listed = place >= 0
            chances = -vocabulary.log_totals[words.spaced[words.places]]
            chances[listed] += vocabulary.log_counts[place[listed]]
            for block, ids, around in words.blocks(np.arange(len(chances)), shape):
                hidden, found = _hidden(around, inputs), np.zeros(len(ids), np.float32)
                for which, among, right in _choices(ids, shape):
                    scores = _scores(hidden[which], outputs[among], offsets[among])
                    found[which] += scores[right, np.arange(len(right))]
                    found[which] -= np.log(np.exp(scores, out=scores).sum(axis=0))
                chances[block] += found
            counts = np.diff(words.bounds)
            totals = np.bincount(np.repeat(np.arange(batch.num_rows), counts), weights=chances, minlength=batch.num_rows)
            ends = np.append(0, np.cumsum(~listed))[words.bounds]
            unlisted = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.hashes[~listed]))
            columns = [batch.column("row"), batch.column("id"), pa.array(counts, pa.int64()), pa.array(totals.astype(float)), unlisted]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_words", "log_likelihood", "unlisted"])


def pseudo_likelihood(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sum and mean of the log-probabilities of every word of each document, each given its neighbours.

    Returns ``id_column``, ``n_words``, ``log_likelihood`` and
    ``mean_log_likelihood``, one row per input row, repeated rows and null ids
    included. Null texts and texts without words have a sum of 0 and a null
    mean. A word that the model was not trained on counts as seen once. Other
    columns are ignored, whatever their names.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shape, vocabulary, values = model.shape, model.vocabulary, model.values
    scored = stored(
        rows.mapInArrow(
            lambda batches: _score(batches, shape, vocabulary, values),
            f"row long, id {id_type}, n_words long, log_likelihood double, unlisted array<long>",
        ),
        "word_chances",
    )
    # Listed words are too frequent to be joined evenly, and are not in ``unlisted``; the logarithm of one is 0.
    counts = model.counts.filter(F.col("count") > 1).select("word", F.log("count").alias("log_count"))
    unlisted = (
        scored.select(F.col("row").alias("counted_row"), F.explode("unlisted").alias("word"))
        .join(counts, "word")
        .groupBy("counted_row")
        .agg(F.sum("log_count").alias("log_counts"))
    )
    total = F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
    return (
        scored.drop("unlisted")
        .join(unlisted, F.col("row") == F.col("counted_row"), "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            total.alias("log_likelihood"),
            F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"),
        )
    )
