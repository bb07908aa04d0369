"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; ids count from 0, and columns clash with results."""

    def build(texts: list[str | None]) -> DataFrame:
        rows = [(i, t, "xx", None, 0, 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, shard string, score double, n_words int, size int")

    return build
