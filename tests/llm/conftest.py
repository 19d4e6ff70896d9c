"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; ids count from zero unless pairs (doc_id, text) are given."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], DOCUMENT_COLUMNS)

    return make
