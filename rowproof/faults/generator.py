"""Generate valid synthetic orders as a baseline for defect injection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad

from rowproof.errors import InputError
from rowproof.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowproof.orders import ID_PREFIX, STANDARD_POLICY, OrderPolicy
from rowproof.sources.csv import FIRST_ROW_NUM

# Value ranges for the generated order fields.
NUM_CUSTOMERS = 300
FIRST_DAY, DAYS_AFTER = "2026-01-01", 240
LEAST_AMOUNT, GREATEST_AMOUNT = 100, 5000


def generate_valid_orders(
    spark: SparkSession,
    num_orders: int,
    seed: int = DEFAULT_SEED,
    policy: OrderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Generate ``num_orders`` orders with sequential ids. Each is deterministic given the seed and its row number."""
    if num_orders >= 10**policy.id_digits:
        raise InputError(
            f"{num_orders} orders need ids of more than {policy.id_digits} digits"
        )
    rng = RowRandomGenerator(seed)
    range_df = spark.range(num_orders).withColumn("row_num", col("id") + FIRST_ROW_NUM)
    return range_df.select(
        "row_num",
        _format_id(ID_PREFIX, col("id") + 1, policy.id_digits).alias("order_id"),
        _format_id("CUST", rng.integer("customer", 1, NUM_CUSTOMERS), 4).alias(
            "customer_id"
        ),
        rng.date_text("date", FIRST_DAY, DAYS_AFTER).alias("order_date"),
        rng.amount_text("amount", LEAST_AMOUNT, GREATEST_AMOUNT).alias("amount"),
        rng.choice("status", policy.statuses).alias("status"),
    )


def _format_id(prefix: str, number: Column, digits: int) -> Column:
    return concat(lit(prefix), lpad(number.cast("string"), digits, "0"))
