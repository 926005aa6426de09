"""Small made-up documents, among them odd ones."""

from __future__ import annotations

import random

import pytest

# `name`, `key` and `n_words` clash with names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, name string, key long, n_words int"


def sentence(seed: int, words: int) -> str:
    """Words made up for the tests, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def documents(spark, rows: dict[int, str | None], **columns):
    """Documents from ids and texts; ``columns`` gives other columns' values by id."""
    def value(name, i):
        return columns.get(name, {}).get(i)
    return spark.createDataFrame([(i, text, value("lang", i), value("source", i), "x", 7, 3) for i, text in rows.items()], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    passage = sentence(1, 60)
    return {1: None, 2: "", 3: " \t\n ", 4: "One", 5: "two words", 6: sentence(6, 50_000), 7: passage, 8: passage.upper(),
            9: f"{sentence(9, 20)}\n{passage} {sentence(10, 20)}", 10: sentence(11, 40), 11: "é ü ñ 漢字 \x00 !!", 12: "same " * 50}


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    return documents(spark, odd_texts)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
