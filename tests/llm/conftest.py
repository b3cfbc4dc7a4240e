import duckdb
import pyarrow.parquet as pq
import pytest

from riskloom.sources.tables import table_path


@pytest.fixture(scope="session")
def texts(data_dir) -> dict[int, str]:
    """Return the test dataset's document texts, keyed by `doc_id` in ascending order."""
    columns = (
        pq.read_table(table_path(data_dir, "documents"), columns=["doc_id", "text"])
        .sort_by("doc_id")
        .to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return lambda query: connection.sql(query).to_arrow_table()
