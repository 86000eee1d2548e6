"""Small document tables for the text operators. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, score string, fingerprint string"


@pytest.fixture(scope="session")
def prose():
    """Invented sentences, the same for each seed."""

    def write(seed: int, words: int = 60) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(("ta", "ro", "mi", "len", "su", "dor")) for _ in range(pick.randint(1, 4))) for _ in range(words)) + "."

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from texts, with columns whose names clash with results."""

    def make(texts: list[str | None], first: int = 0):
        return spark.createDataFrame([(first + i, t, "xx", "kept", "kept") for i, t in enumerate(texts)], DOCUMENT)

    return make
