"""Data profiling for raw string columns, used to explore the data before writing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lead,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from rowproof.functions.text import shape
from rowproof.operators.tally import generate_constant_rows, stack, value_counts
from rowproof.orders import STANDARD_POLICY, OrderPolicy, order_number
from rowproof.sources.scratch import materialize


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return null, blank and distinct counts, lengths and the top value per field, even for empty input."""
    all_fields_df = generate_constant_rows(
        df.sparkSession,
        explode(lit(list(fields))).alias("field_name"),
        lit(0).alias("count"),
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return (
        stack([value_counts(df, fields), all_fields_df])
        .groupBy("field_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["rank"]).alias("top_count"),
        )
    )


def profile_value_patterns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the character patterns in each field, with their count, share and first row number."""
    values_df = df.unpivot("row_num", list(fields), "field_name", "value").dropna(
        subset="value"
    )
    patterns_df = materialize(
        values_df.groupBy("field_name", shape(col("value")).alias("shape")).agg(
            F.count("*").alias("value_count"), F.min("row_num").alias("first_row_num")
        )
    )
    field_totals_df = patterns_df.groupBy("field_name").agg(
        F.sum("value_count").alias("field_values")
    )
    share = (col("value_count") / col("field_values")).alias("share")
    joined_df = patterns_df.join(broadcast(field_totals_df), "field_name")
    return joined_df.select(
        "field_name", "shape", "value_count", share, "first_row_num"
    )


def find_order_number_gaps(
    orders_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find the ranges of missing order numbers between existing ones.

    Numbers are bucketed by the first half of their digits. Gaps are detected within each bucket and
    between bucket boundaries, so for nine digits no window partition exceeds 100,000 rows.
    """
    numbers_df = (
        orders_df.filter(policy.id_is_well_formed())
        .select(order_number().alias("number"))
        .distinct()
    )
    numbers_df = numbers_df.withColumn(
        "block", expr(f"number DIV {10 ** (policy.id_digits // 2)}")
    )
    within_bucket_df = numbers_df.select(
        col("number").alias("below"),
        lead("number")
        .over(Window.partitionBy("block").orderBy("number"))
        .alias("above"),
    )
    bounds_df = numbers_df.groupBy("block").agg(
        F.min("number").alias("lowest"), F.max("number").alias("below")
    )
    cross_bucket_df = bounds_df.select(
        "below", lead("lowest").over(Window.orderBy("block")).alias("above")
    )
    gaps_df = within_bucket_df.unionByName(cross_bucket_df).select(
        (col("below") + 1).alias("gap_start"),
        (col("above") - 1).alias("gap_end"),
        (col("above") - col("below") - 1).alias("missing_count"),
    )
    return gaps_df.filter(col("missing_count") > 0)
