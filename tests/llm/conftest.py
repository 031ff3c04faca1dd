"""Small documents, all made up for these tests, with the odd rows every operator must take."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, kept string, count long"


def words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts):
        rows = [(n, text, "en", f"s{n % 2}", len(text or ""), "x", None, 1) for n, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long text, repeated rows, and columns named like results."""
    rows = [
        (1, None, None, None, None, None, None, None),
        (2, "", "en", "a", 0, "x", "y", 3),
        (3, words(0, 30000), "en", "a", 9, "x", "y", 3),
        (4, " \t\n \n", "en", None, 5, "x", "y", 3),
        (5, "Same row\nÉté", "fr", "b", 12, "x", "y", 3),
        (5, "Same row\nÉté", "fr", "b", 12, "x", "y", 3),
        (None, words(0, 40), "en", "a", 9, "x", "y", 3),
        (6, "x" * 200000, "en", "a", 200000, "x", "y", 3),
    ]
    return spark.createDataFrame(rows, SCHEMA)
