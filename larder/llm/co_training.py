"""Quality classifier co-trained on two views of a document: its text and its metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.word_hashes import LETTERS_AND_DIGITS, byte_set, slices, word_hashes

WORD_FEATURES = 1 << 20
_CLASSES = (byte_set((0x41, 0x5A)), byte_set((0x30, 0x39)), byte_set((0x0A, 0x0A)), ~(LETTERS_AND_DIGITS | byte_set((0x20, 0x20))))


@dataclass
class Rows:
    """Features of documents: present keys of all rows in one array with each row's bounds, and measures."""

    keys: np.ndarray
    bounds: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[np.ndarray], measures: Sequence[Sequence[float]]) -> Rows:
        joined = np.concatenate([np.empty(0, np.int64), *keys]).astype(np.int64)
        return cls(joined, np.cumsum([0, *map(len, keys)]), np.array(measures, float))

    def take(self, chosen: np.ndarray) -> Rows:
        keys = [self.keys[self.bounds[row] : self.bounds[row + 1]] for row in chosen]
        return Rows.of(keys, self.measures[chosen])

    @property
    def row_of_key(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.measures)), np.diff(self.bounds))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights, the last a constant, of a logistic regression on a few inputs, by Newton's method."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = _sigmoid(inputs @ weights)
        slope = inputs.T @ (chance - labels) + 0.1 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


class View:
    """Logistic regression on the keys that tell the classes apart best, and on measures."""

    def __init__(self, rows: Rows, labels: np.ndarray, most_keys: int = 4096, steps: int = 200):
        keys, places = np.unique(rows.keys, return_inverse=True)
        good = np.bincount(places, labels[rows.row_of_key], len(keys))
        found = np.bincount(places, minlength=len(keys))
        share = labels.mean()
        gap = np.abs(good - found * share) / np.sqrt(found * share * (1 - share) + 1)
        best = np.sort(np.argsort(-gap * (found >= 5), kind="stable")[:most_keys])
        self.keys = keys[best]
        self.middle, self.spread = rows.measures.mean(axis=0), rows.measures.std(axis=0) + 1e-6
        self.weights, self.scale = np.zeros(len(self.keys) + rows.measures.shape[1] + 1), (1.0, 0.0)
        row, key, measures = self._inputs(rows)
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            error = (_sigmoid(self._sum(row, key, measures)) - labels) / len(labels)
            slope = np.concatenate([np.bincount(key, error[row], len(self.keys)), error @ measures]) + 1e-5 * self.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            self.weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def _inputs(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, rows.keys), len(self.keys) - 1)
            known = self.keys[place] == rows.keys
        else:
            place, known = np.zeros(len(rows.keys), int), np.zeros(len(rows.keys), bool)
        measures = np.clip((rows.measures - self.middle) / self.spread, -5, 5)
        return rows.row_of_key[known], place[known], np.column_stack([measures, np.ones(len(measures))])

    def _sum(self, row: np.ndarray, key: np.ndarray, measures: np.ndarray) -> np.ndarray:
        return np.bincount(row, self.weights[key], len(measures)) + measures @ self.weights[len(self.keys) :]

    def calibrate(self, rows: Rows, labels: np.ndarray) -> None:
        """Fit slope and offset so that scores are log-odds on rows not trained on."""
        self.scale = tuple(_logistic(self._sum(*self._inputs(rows))[:, None], labels))

    def log_odds(self, rows: Rows) -> np.ndarray:
        return np.clip(self.scale[0] * self._sum(*self._inputs(rows)) + self.scale[1], -30, 30)


@dataclass
class CoTrained:
    """Both views and the weights that combine their log-odds."""

    content: View
    metadata: View
    weights: np.ndarray

    def chances(self, content: Rows, metadata: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        views = np.column_stack([self.content.log_odds(content), self.metadata.log_odds(metadata)])
        return _sigmoid(views[:, 0]), _sigmoid(views[:, 1]), _sigmoid(views @ self.weights[:2] + self.weights[2])


def _content(texts: pa.Array) -> tuple[list[np.ndarray], list[list[float]]]:
    """Hashed distinct words of each text, and measures of its characters and repetition."""
    words, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
    keys, measures = [], []
    for text, start, end in zip(texts.cast(pa.binary()).to_pylist(), bounds[:-1], bounds[1:], strict=True):
        distinct, counts = np.unique(words[start:end], return_counts=True)
        keys.append(np.unique(distinct % np.uint64(WORD_FEATURES)).astype(np.int64))
        data = np.frombuffer(text or b"", np.uint8)
        size, number = max(len(data), 1), max(end - start, 1)
        shares = [np.count_nonzero(flags[data]) / size for flags in _CLASSES]
        measures.append([np.log1p(end - start), size / number, len(distinct) / number, counts.max(initial=0) / number, *shares])
    return keys, measures


def _metadata(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[list[float]]]:
    labels, numbers = batch.column("labels").to_pylist(), batch.column("numbers").to_pylist()
    sizes = [[0.0 if n is None else float(np.sign(n) * np.log1p(abs(n))) for n in row] for row in numbers]
    return [np.unique(np.array(row, np.int64)) for row in labels], sizes


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            columns = [*_content(batch.column("text")), *_metadata(batch)]
            kinds = (pa.int32(), pa.float32(), pa.int64(), pa.float64())
            arrays = [pa.array(column, pa.list_(kind)) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *arrays], ["label", "words", "text", "labels", "numbers"])


def _scored(batches: Iterator[pa.RecordBatch], model: CoTrained) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            chances = model.chances(Rows.of(*_content(batch.column("text"))), Rows.of(*_metadata(batch)))
            arrays = [batch.column("id"), *map(pa.array, chances)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "content_score", "metadata_score", "score"])


def _fit(content: Rows, metadata: Rows, labels: np.ndarray, rounds: int, confidence: float) -> CoTrained:
    """``labels`` are 1, 0 or NaN where unknown. A fifth of the known ones only calibrates."""
    known, unknown = np.flatnonzero(~np.isnan(labels)), np.flatnonzero(np.isnan(labels))
    held, taught = known[::5], np.setdiff1d(known, known[::5])
    rows, lessons = (content, metadata), [(taught, labels[taught])] * 2
    for number in range(rounds + 1):
        views = []
        for view, (chosen, targets) in zip(rows, lessons, strict=True):
            views.append(View(view.take(chosen), targets))
            views[-1].calibrate(view.take(held), labels[held])
        if number == rounds or not len(unknown):
            break
        # What one view is sure of teaches the other.
        lessons = []
        for view, model in reversed(list(zip(rows, views, strict=True))):
            chance = _sigmoid(model.log_odds(view.take(unknown)))
            sure = np.maximum(chance, 1 - chance) >= confidence
            lessons.append((np.append(taught, unknown[sure]), np.append(labels[taught], chance[sure] > 0.5)))
    odds = np.column_stack([model.log_odds(view.take(held)) for view, model in zip(rows, views, strict=True)])
    return CoTrained(*views, _logistic(odds, labels[held]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("lang", "source"),
    numbers: Sequence[str] = ("n_chars",),
    sample: int = 10_000,
    rounds: int = 2,
    confidence: float = 0.98,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Chance that each document is good, learnt from ``labels`` (``id_column``, ``good`` as 0 or 1).

    One classifier reads the text, the other the metadata columns. Over
    ``rounds`` rounds each labels the unlabelled documents that it is sure of
    for the other; then their calibrated scores are combined. Fitting uses at
    most ``sample`` labelled and ``sample`` unlabelled documents, those with the
    smallest id hashes; every document is scored.

    Returns ``id_column``, ``content_score``, ``metadata_score``, ``score`` and
    ``kept`` (score of at least a half), one row per input row. Null texts are
    empty, null numbers 0, and null categories a category of their own. If the
    sample lacks good or bad documents, all scores are null and all documents
    are kept. Further columns are ignored, whatever their names.
    """
    hashed = [F.xxhash64(F.lit(name), F.col(name)) for name in categories]
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.array(*hashed).cast("array<long>").alias("labels"),
        F.array(*[F.col(name).cast("double") for name in numbers]).cast("array<double>").alias("numbers"),
    )
    order = F.xxhash64("id")
    known = labels.select(F.col(id_column).alias("id"), F.col("good").cast("double").alias("label")).dropna()
    known = known.groupBy("id").agg(F.min("label").alias("label"))
    taught = known.orderBy(order, "id").limit(sample)
    others = rows.select("id").join(known, "id", "left_anti").dropna().orderBy(order, "id").limit(sample)
    # At most twice the sample, so small enough to broadcast.
    chosen = F.broadcast(taught.unionByName(others.withColumn("label", F.lit(None).cast("double"))))
    described = rows.join(chosen, "id").mapInArrow(
        _described, "label double, words array<int>, text array<float>, labels array<long>, numbers array<double>"
    )
    found = described.toPandas()
    targets = found["label"].to_numpy(float)
    counts = [np.count_nonzero(targets == label) for label in (0, 1)]
    if min(counts) < 10:
        scores = [F.lit(None).cast("double").alias(name) for name in ("content_score", "metadata_score", "score")]
        return rows.select(F.col("id").alias(id_column), *scores, F.lit(True).alias("kept"))
    mixed = np.random.default_rng(5).permutation(len(found))
    found, targets = found.iloc[mixed], targets[mixed]
    content, metadata = (Rows.of(list(found[k]), np.stack(list(found[m]))) for k, m in (("words", "text"), ("labels", "numbers")))
    model = _fit(content, metadata, targets, rounds, confidence)
    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(
        lambda batches: _scored(batches, model), f"id {id_type}, content_score double, metadata_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column).withColumn("kept", F.col("score") >= 0.5)
