"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import pytest
from made_up import prose

@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, blank, tiny, repeated and very long texts; unusual spaces and characters; a vocabulary's special token."""
    copy = prose(3)
    return {
        1: None, 2: "", 3: " \n\t ", 4: "a", 5: copy, 6: copy, 7: prose(4, 30_000), 8: "é́ x　y\xa0 z\x1c \x85 🦅" * 40,
        9: "word " * 300, 10: "12 34 !!", 11: "<|endoftext|> it's\r\n\r\n done  ", 12: "x" * 5000, 13: copy.replace("river", "canal", 1),
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table with further columns whose names clash with the operators' own."""
    rows = [(i, t, "x", 1, 2.0) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, words int, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
