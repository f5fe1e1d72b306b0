"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook.sources.storage import session_setting
from tests.llm.corpora import Rows


@pytest.fixture
def spark(spark):
    """Yield the shared session with fewer shuffle partitions, since these operators run many small shuffles."""
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield spark


@pytest.fixture
def data_folder(tmp_path):
    """Return a function that writes rows as the ``documents`` table and returns the data folder."""

    def write_documents(rows: Rows) -> str:
        texts = [text for _, text in rows]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(["web"] * len(rows), pa.string()),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        }
        pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_documents


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Rows:
    """Return the sample documents as ``(doc_id, text)`` pairs."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
