"""Small tables with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, n_words string, size string, pii string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    common = "the of and to in a is that".split()
    words = [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, n, 9))


@pytest.fixture(scope="module")
def docs(spark):
    """Normal, repeated, null, empty, blank, very long and one-word texts; columns named as the operators' own."""
    texts = [prose(i, 120) for i in range(12)] + [prose(3, 120)] * 2 + [
        None, "", " \n\t ", "word", prose(99, 30_000), "a b c " * 60, "same line\nsame line\n\nsame line"]
    rows = [(i, t, ["x", "y", None][i % 3], "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2], (None, prose(5, 80), "x", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
