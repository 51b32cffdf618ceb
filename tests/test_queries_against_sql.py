"""Compare each query's schema and rows with its DuckDB reference SQL, if any, on realistic, adversarial and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from rowproof.errors import InputError
from rowproof.queries import get_queries_by_name
from tests.helpers import assert_same_rows, rows
from tests.hostile_tables import write_tables

QUERIES = get_queries_by_name()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_REQUIRING_SNAPSHOT = {
    "validate_latest_snapshot",
    "read_latest_snapshot",
    "sender_files_to_warehouse",
}
# DuckDB-to-Spark mapping for types whose names differ.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# The adversarial dataset also runs with a non-UTC time zone and automatic broadcast joins disabled.
SPARK_CONFIG_BY_DATASET = {
    "realistic": {},
    "hostile": {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty": {},
}
CASES = [
    (data, name)
    for data in SPARK_CONFIG_BY_DATASET
    for name in QUERIES
    if REFERENCE_SQL[name] or data != "realistic"
]


@pytest.fixture(scope="module")
def folders(spark, small_data, tmp_path_factory):
    return {
        "realistic": small_data,
        "hostile": write_tables(tmp_path_factory.mktemp("hostile")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(data, name):
        session = spark.newSession()
        for key, value in SPARK_CONFIG_BY_DATASET[data].items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, folders[data])
        return result_df.dtypes, rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_runs_and_matches_reference_sql(results, folders, data, name):
    if data == "empty" and name in QUERIES_REQUIRING_SNAPSHOT:
        assert isinstance(results[data, name].exception(), InputError)
        return
    actual_dtypes, actual_rows = results[data, name].result()
    if REFERENCE_SQL[name]:
        with duckdb.connect() as conn:
            for table_path in Path(folders[data]).glob("*.parquet"):
                conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
            expected = conn.sql(REFERENCE_SQL[name])
            expected_types = [
                SPARK_TYPES.get(str(dtype), str(dtype).lower())
                for dtype in expected.types
            ]
            assert actual_dtypes == list(zip(expected.columns, expected_types))
            assert_same_rows(actual_rows, expected.fetchall())
