"""Check that each deterministic job matches its reference SQL on the provided, edge-case and empty datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from riskloom.plans import find_jobs
from tests.comparing import assert_same_rows, open_tables

DATA_DIR_FIXTURES = ["data_dir", "awkward_dir", "empty_dir"]
# Maps each generated ID column to the table whose existing IDs it must exceed.
ID_TABLES = {
    "transaction_id": "fact_transactions",
    "geo_area_id": "dim_geo_area",
    "alert_id": "alerts",
}
# Force the large-table code paths on the edge-case dataset: disable broadcasts and split hot keys.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.riskloom.maxBroadcastRows": "0",
    "spark.riskloom.rowsPerSlice": "9",
}


def is_new(row: dict) -> bool:
    return row.get("is_new", True) and row.get("outcome", "stored") == "stored"


def find_jobs_with_reference_sql():
    for name, job in find_jobs().items():
        statements = vars(importlib.import_module(f"{job.__module__}_sql"))
        for suffix in ("", "_WITHOUT_IDS"):
            if name.upper() + suffix in statements:
                yield pytest.param(
                    job, statements[name.upper() + suffix], bool(suffix), id=name
                )


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Jobs mostly wait on small tables, so they run well concurrently."""

    def run_job(job, session, input_dir):
        return job(session, input_dir).toArrow()

    sessions = {tables: spark.newSession() for tables in DATA_DIR_FIXTURES}
    for key, value in LARGE_TABLE_CONF.items():
        sessions["awkward_dir"].conf.set(key, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(
            run_job, job, sessions[tables], request.getfixturevalue(tables)
        )
        for job, tables in map(itemgetter("job", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    ("job", "statement", "generates_ids"), list(find_jobs_with_reference_sql())
)
def test_job_matches_reference_sql(
    request, results, tables, job, statement, generates_ids
):
    if tables == "empty_dir" and job.__name__ == "class_weight_candidates":
        with pytest.raises(ValueError, match="both classes"):
            results[job, tables].result()
        return

    database = open_tables(request.getfixturevalue(tables))
    actual, expected = (
        results[job, tables].result(),
        database.sql(statement).to_arrow_table(),
    )
    if generates_ids:
        (id_col,) = set(actual.column_names) - set(expected.column_names)
        new_ids = [row[id_col] for row in actual.to_pylist() if is_new(row)]
        max_id = database.sql(
            f"SELECT coalesce(max({id_col}), 0) FROM {ID_TABLES[id_col]}"
        ).fetchall()[0][0]
        assert sorted(new_ids) == list(range(max_id + 1, max_id + 1 + len(new_ids)))
        actual = actual.drop_columns(id_col)
    assert_same_rows(actual, expected)
