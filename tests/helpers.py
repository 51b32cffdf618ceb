"""Test data builders and assertion helpers. All orders are synthetic."""

import math
from collections.abc import Callable, Iterable
from datetime import date
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowproof.orders import BATCH_SCHEMA, SNAPSHOT_SCHEMA
from rowproof.sources.landing import LandingStore

VALID_ORDER = {
    "customer_id": "CUST00000001",
    "order_date": "2026-03-01",
    "amount": "100.50",
    "status": "Shipped",
}
HEADER = "order_id,customer_id,order_date,amount,status"


def order_id(number: int) -> str:
    return f"ORD{number:09}"


def august_date(day: int) -> date:
    return date(2026, 8, day)


def make_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def make_order_records(overrides: Iterable[dict]) -> list[dict]:
    """Build one order per dict of overrides. Defaults are valid values, a unique id and row numbers from 2."""
    return [
        {"row_num": number + 1, "order_id": order_id(number), **VALID_ORDER, **fields}
        for number, fields in enumerate(overrides, 1)
    ]


def make_orders_df(
    spark: SparkSession, *overrides: dict, schema: str = BATCH_SCHEMA
) -> DataFrame:
    return make_df(spark, schema, make_order_records(overrides))


def snapshots(spark: SparkSession, *specs: tuple[int, int, dict]) -> DataFrame:
    """Build a snapshot DataFrame from (day of August, order number, field overrides) tuples."""
    overrides = [
        {"snapshot_date": august_date(day), "order_id": order_id(number), **fields}
        for day, number, fields in specs
    ]
    return make_orders_df(spark, *overrides, schema=SNAPSHOT_SCHEMA)


def make_landing_store(
    spark: SparkSession, root: str, objects: dict[str, str]
) -> LandingStore:
    landing = LandingStore(spark, root)
    landing.put(
        make_df(spark, "object_key STRING, content_text STRING", objects.items())
    )
    return landing


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, or all columns by default, as sorted tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, rounding the sort key so that floating-point error does not affect the order."""

    def sort_key(value):
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        return (2, 0) if value is None else (0, value)

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records its jobs wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_executed_stages(spark, action)
    )


def get_executed_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each of its stages that completed at least one task."""
    sc, job_group = spark.sparkContext, uuid4().hex
    previous_job_group = sc.getLocalProperty("spark.jobGroup.id")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", previous_job_group)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage)
        for stage in sorted(stage_ids)
        if tracker.getStageInfo(stage)
    ]
    return [attempt for attempt in attempts if attempt.numCompleteTasks()]
