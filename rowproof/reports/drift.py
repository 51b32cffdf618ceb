"""Distribution drift of each snapshot's valid orders, using the first snapshot as the baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    first,
    greatest,
    try_divide,
    when,
)

from rowproof.functions.parsing import parse_number
from rowproof.operators.ordered import with_running_aggregates
from rowproof.orders import STANDARD_POLICY, OrderPolicy
from rowproof.sources.scratch import materialize


def compute_drift(
    snapshots_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each snapshot's exact Kolmogorov-Smirnov (amount) and total variation (status) distances."""
    counts_df = _count_valid_rows(snapshots_df, policy)
    daily_stats_df = _compute_sizes_and_status_distances(counts_df, policy.statuses)
    amount_distances_df = _compute_amount_ks_distances(counts_df, daily_stats_df)
    distances_df = daily_stats_df.join(amount_distances_df, "snapshot_date", "left")
    return distances_df.select(
        "snapshot_date", "valid_records", "amount_distance", "status_distance"
    )


def _count_valid_rows(snapshots_df: DataFrame, policy: OrderPolicy) -> DataFrame:
    """Count valid ``rows`` per date, amount and status. Failed rows count as 0, so every date is retained."""
    validation = policy.validate_snapshots(snapshots_df)
    is_valid = ~validation.any_failed
    grouped = validation.flagged.groupBy(
        "snapshot_date",
        when(is_valid, parse_number(col("amount"))).alias("amount"),
        when(is_valid, col("status")).alias("status"),
    )
    return materialize(grouped.agg(count_if(is_valid).alias("rows")))


def _compute_sizes_and_status_distances(
    counts_df: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    def get_baseline_value(value: Column) -> Column:
        return first(value).over(Window.orderBy("snapshot_date"))

    status_counts_df = (
        counts_df.groupBy("snapshot_date")
        .pivot("status", list(statuses))
        .sum("rows")
        .fillna(0)
    )
    valid_records = sum(status_counts_df[status] for status in statuses)
    shares = [
        try_divide(status_counts_df[status], valid_records) for status in statuses
    ]
    return status_counts_df.select(
        "snapshot_date",
        valid_records.alias("valid_records"),
        get_baseline_value(valid_records).alias("baseline_records"),
        (sum(F.abs(share - get_baseline_value(share)) for share in shares) / 2).alias(
            "status_distance"
        ),
    )


def _compute_amount_ks_distances(
    counts_df: DataFrame, daily_stats_df: DataFrame
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each date's amounts and the baseline's.

    A date's empirical CDF is constant between its own amounts, so the maximum difference is at or just
    below one of them. The baseline is only looked up at those amounts and is never replicated per date.
    """
    amounts_df = counts_df.dropna(subset="amount")
    daily_df = amounts_df.groupBy("snapshot_date", "amount").agg(
        F.sum("rows").alias("rows")
    )
    daily_df = with_running_aggregates(
        daily_df, ["amount"], within=["snapshot_date"], sums={"below": col("rows")}
    )

    is_baseline = col("snapshot_date") == counts_df.agg(F.min("snapshot_date")).scalar()
    weighted_df = amounts_df.withColumn(
        "rows", when(is_baseline, col("rows")).otherwise(0)
    )
    baseline_df = weighted_df.groupBy("amount").agg(
        F.sum("rows").alias("baseline_rows")
    )
    baseline_df = with_running_aggregates(
        baseline_df, ["amount"], sums={"baseline_below": col("baseline_rows")}
    )

    def compute_cdf_diff(row_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            row_count / col("valid_records")
            - try_divide(baseline_count, "baseline_records")
        )

    diff_below = compute_cdf_diff(col("below"), col("baseline_below"))
    diff_at = compute_cdf_diff(
        col("below") + col("rows"), col("baseline_below") + col("baseline_rows")
    )
    joined_df = daily_df.join(baseline_df, "amount").join(
        broadcast(daily_stats_df), "snapshot_date"
    )
    return joined_df.groupBy("snapshot_date").agg(
        F.max(greatest(diff_below, diff_at)).alias("amount_distance")
    )
