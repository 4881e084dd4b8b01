"""A checkpoint folder and small tables for the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a table of documents with a clashing extra column, from a list of texts made up for the test."""

    def make(texts, **columns):
        rows = [(k, t, "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)

    return make
