"""Fixtures shared by the tests of the text operators."""

from __future__ import annotations

import pytest
from made_up_text import SCHEMA, prose, rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in any column, empty, blank and very long texts, ties and repeated rows."""
    texts = [None, "", " \n\t ", "one", prose(1, 60), prose(1, 60), prose(2, 40_000), "x" * 50_000,
             "é\U0001F600 " * 30, prose(3, 80)]
    table = rows(*texts)
    table += [table[4], table[9]]
    table += [(None, prose(4, 50)) + (None,) * 9, (None, None) + (None,) * 9]
    return spark.createDataFrame(table, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
