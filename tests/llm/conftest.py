"""Small made-up texts for tests of the text corpus operators."""

from __future__ import annotations

import os
import random

import pytest

# Worker processes must find the library as the tests do.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


class Maker:
    """Random texts over an invented vocabulary."""

    def __init__(self, spark, seed: int = 1) -> None:
        self.spark, self.random = spark, random.Random(seed)
        self.vocabulary = ["".join(self.random.choices("abcdefghij", k=self.random.randint(2, 8))) for _ in range(2000)]

    def words(self, n: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=n)

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def docs(self, texts: list[str | None]):
        return self.table([(i, t) for i, t in enumerate(texts)])

    def table(self, rows: list[tuple], schema: str = "doc_id long, text string"):
        return self.spark.createDataFrame(rows, schema)


@pytest.fixture
def make(spark):
    return Maker(spark)
