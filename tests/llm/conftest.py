from pathlib import Path

import pytest
from pyspark.sql import DataFrame

#: Odd texts that every operator must take: nothing, blanks, marks, one word, a long word.
ODD = [None, "", " \n\t ", "...", "word", "Ünï códe 漢字 🙂", "x" * 3000]


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    """Python workers import the library from this checkout."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])


@pytest.fixture()
def table(spark):
    """Documents from a list of texts (numbered from 0), with columns whose names invite clashes."""

    def make(texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
        rows = [(i, t, "en", "mine", 1.5, 7) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, tokens string, score double, id int").repartition(3)

    return make
