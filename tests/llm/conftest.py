"""A function that builds a ``documents`` table folder from a few rows."""

from __future__ import annotations

import pytest


@pytest.fixture()
def corpus(spark, scratch):
    """Writes rows of (doc_id, text, lang, source) and returns the folder."""

    def write(rows: list[tuple]) -> str:
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(*row, *("en", "a")[len(row) - 2 :], len(row[1] or "")) for row in rows]
        spark.createDataFrame(full, schema).repartition(3).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return write


ODD_TEXTS = [None, "", " ", "\n\n", "word", "a\n\nb \t c", "Été 中文 \U0001f600", "long " * 9000]
