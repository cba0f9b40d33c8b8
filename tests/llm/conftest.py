"""Small documents that the tests build: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

from random import Random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, mix string"


def prose(seed: int, words: int) -> str:
    random = Random(seed)
    made = ["".join(random.choices("aeioulmnrst", k=random.randint(2, 8))) for _ in range(words)]
    return " ".join(made)


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 300), prose(2, 90)
    edited = base.split()
    edited[150] = "changed"
    return [
        (10, base),
        (11, base),
        (12, " ".join(edited)),
        (12, " ".join(edited)),
        (13, base.upper()),
        (20, prose(3, 60) + " " + passage + "\n" + prose(4, 80)),
        (21, prose(5, 70) + " " + passage + " " + prose(6, 40)),
        (22, passage),
        (30, prose(7, 400)),
        (31, "word " * 600),
        (32, "one two three"),
        (33, "One  two\tthree"),
        (34, ""),
        (35, None),
        (None, prose(8, 100)),
        (36, " \n "),
        (37, "naïve é " * 3 + prose(9, 50)),
        (38, prose(10, 30_000)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None, None if n % 5 == 0 else f"s{n % 4}", None, "own column") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
