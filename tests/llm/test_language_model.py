"""The neighbour model's passes over made-up words, without a Spark job."""

import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from larder.llm import language_model


@pytest.fixture(scope="module")
def corpus():
    """Texts with frequent and rare words, and the vocabulary of the frequent ones."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 1500) % 5000) for _ in range(200)] + [None, "", "one"]
    batch = pa.RecordBatch.from_pydict({"row": range(len(texts)), "id": range(len(texts)), "text": texts})
    words, times = np.unique(language_model._hashes(batch.column("text"))[0], return_counts=True)
    most = np.sort(np.argsort(-times, kind="stable")[:256])
    vocabulary = language_model.Vocabulary(pd.Index(words[most]), pd.Index(words), np.log(times), np.zeros(512))
    return batch, vocabulary


def test_chances_are_those_of_plain_softmax_choices(corpus):
    batch, vocabulary = corpus
    batch, shape = batch.slice(199), language_model.Shape()
    values = shape.start()
    inputs, outputs, offsets = shape.parts(values)
    found = next(language_model._score(iter([batch]), shape, vocabulary, values)).column("log_likelihood").to_pylist()
    expected = []
    for text in batch.column("text").to_pylist():
        hashes = language_model._hashes(pa.array([text], pa.string()))[0]
        ids, total = vocabulary.ids(hashes), 0.0
        for n, own in enumerate(ids):
            near = [ids[n + step] if 0 <= n + step < len(ids) else shape.ids for step in (-2, -1, 1, 2)]
            chances = np.exp(outputs @ np.tanh(sum(inputs[row][one] for row, one in enumerate(near))) + offsets)
            group, member = divmod(own, shape.members)
            members = chances[shape.groups :].reshape(shape.groups, shape.members)[group]
            total += np.log(chances[group] / chances[: shape.groups].sum()) + np.log(members[member] / members.sum())
        expected.append(total + vocabulary.log_counts[vocabulary.listed.get_indexer(hashes)].sum())
    assert found == pytest.approx(expected, rel=1e-5)


def test_learning_takes_few_times_the_cpu_of_reading_the_words(corpus):
    batch, vocabulary = corpus
    shape = language_model.Shape()

    def seconds(work):
        start = time.thread_time()
        work()
        return time.thread_time() - start

    reading = min(seconds(lambda: language_model._hashes(batch.column("text"))) for _ in range(7))
    learning = min(seconds(lambda: list(language_model._learn(iter([batch]), shape, vocabulary, shape.start(), 0))) for _ in range(7))
    assert learning < 9 * reading
