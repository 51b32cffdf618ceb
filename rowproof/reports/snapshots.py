"""Reports across daily snapshots, for issues that cannot be detected in a single batch.

Every window partition here has at most one row per date: either daily counts or one order's history.
Partition size is bounded by the number of dates, however often an ID is duplicated within a day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    median,
    sequence,
    struct,
    when,
)

from rowproof.functions.ratios import exact_product
from rowproof.functions.text import changed_fields
from rowproof.operators.tally import generate_constant_rows, stack
from rowproof.operators.validation import (
    count_failures,
    explode_rules,
    unpivot_rule_counts,
    validate,
)
from rowproof.orders import ORDER_VALUES, STANDARD_POLICY, OrderPolicy

FINAL_STATUSES = ("Delivered", "Cancelled")


def check_snapshot_completeness(snapshots_df: DataFrame) -> DataFrame:
    """Classify each day's export as MISSING, SHRUNK or OK, from the first snapshot date to the last."""
    date_window = Window.orderBy("snapshot_date")
    exports_df = (
        snapshots_df.groupBy("snapshot_date")
        .count()
        .withColumn("export", struct("snapshot_date", "count"))
    )
    end_date = coalesce(
        date_sub(lead("snapshot_date").over(date_window), 1), "snapshot_date"
    )
    ranges_df = exports_df.withColumns(
        {"earlier": lag("export").over(date_window), "until": end_date}
    )
    calendar_df = ranges_df.withColumn(
        "calendar_date", explode(sequence("snapshot_date", "until"))
    )
    has_export = col("calendar_date") == col("snapshot_date")
    previous = when(has_export, col("earlier")).otherwise(col("export"))
    status = (
        when(~has_export, "MISSING")
        .when(col("count") * 2 < previous["count"], "SHRUNK")
        .otherwise("OK")
    )
    return calendar_df.select(
        "calendar_date",
        when(has_export, col("count")).otherwise(0).alias("record_count"),
        previous["snapshot_date"].alias("previous_date"),
        previous["count"].alias("previous_count"),
        status.alias("verdict"),
    )


def diff_snapshots(
    snapshots_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the orders that were ADDED, REMOVED or CHANGED between consecutive snapshots."""
    date_window = Window.orderBy("snapshot_date")
    dates_df = (
        snapshots_df.select("snapshot_date")
        .distinct()
        .withColumn("day_before", lag("snapshot_date").over(date_window))
        .withColumn("day_after", lead("snapshot_date").over(date_window))
    )
    values = struct(*ORDER_VALUES)
    diff_df = (
        policy.sightings(snapshots_df)
        .join(broadcast(dates_df), "snapshot_date")
        .withColumns(
            {
                "was_there": lag("snapshot_date")
                .over(_order_history_window())
                .eqNullSafe(col("day_before")),
                "stays": lead("snapshot_date")
                .over(_order_history_window())
                .eqNullSafe(col("day_after")),
                "earlier": lag(values).over(_order_history_window()),
            }
        )
        .withColumn("changed", changed_fields(col("earlier"), values, ORDER_VALUES))
    )

    def build_change(
        change_type: str, date_col: str, previous_date_col: str, fields: Column
    ) -> Column:
        return struct(
            col(date_col).alias("snapshot_date"),
            "order_id",
            col(previous_date_col).alias("previous_date"),
            lit(change_type).alias("change_type"),
            fields.alias("changed_fields"),
        )

    added = build_change("ADDED", "snapshot_date", "day_before", lit(""))
    changed = build_change("CHANGED", "snapshot_date", "day_before", col("changed"))
    removed = build_change("REMOVED", "day_after", "snapshot_date", lit(""))
    upserted = when(~col("was_there"), added).when(col("changed") != "", changed)
    return diff_df.select(inline(array(upserted, when(~col("stays"), removed)))).dropna(
        subset="previous_date"
    )


def find_status_regressions(
    snapshots_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find order status transitions from Shipped back to Pending, or out of a final status."""
    status = col("status")
    previous_status = col("previous_status")
    transitions_df = (
        policy.sightings(snapshots_df, ["status"])
        .filter(status.isin(*policy.statuses))
        .select(
            "order_id",
            "snapshot_date",
            "status",
            lag("snapshot_date").over(_order_history_window()).alias("previous_date"),
            lag("status").over(_order_history_window()).alias("previous_status"),
        )
    )
    is_reverted = (previous_status == "Shipped") & (status == "Pending")
    return transitions_df.filter(
        is_reverted
        | (previous_status.isin(*FINAL_STATUSES) & (status != previous_status))
    )


def detect_failure_rate_spikes(
    snapshots_df: DataFrame,
    policy: OrderPolicy = STANDARD_POLICY,
    lookback_snapshots: int = 7,
    min_failures: int = 5,
) -> DataFrame:
    """Return each rule's failure rate per snapshot, alerting when it exceeds twice the trailing baseline."""
    counts_df = count_failures(snapshots_df, policy.rules, ["snapshot_date"])
    baseline_window = (
        Window.partitionBy("rule_id")
        .orderBy("snapshot_date")
        .rowsBetween(-lookback_snapshots, -1)
    )
    failed = col("failed_count")
    total = col("total_records")
    baseline_failed = F.sum(failed).over(baseline_window)
    baseline_total = F.sum(total).over(baseline_window)
    is_spike = exact_product(failed, baseline_total) > exact_product(
        baseline_failed * 2, total
    )
    return unpivot_rule_counts(
        counts_df, policy.rules, "snapshot_date", "total_records"
    ).select(
        "snapshot_date",
        "rule_id",
        "failed_count",
        (failed / total).alias("failure_rate"),
        (baseline_failed / baseline_total).alias("baseline_rate"),
        coalesce((failed >= min_failures) & is_spike, lit(False)).alias("alert"),
    )


def compute_repair_times(
    snapshots_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Summarize failure episodes per rule: how many were repaired and how many days that took.

    Only the transitions where an order starts or stops failing a rule are kept. These alternate, so
    the transition after the start of a failure is its repair.
    """
    rules = [rule for rule in policy.row_rules if rule.field != "order_id"]
    flagged_df = validate(policy.sightings(snapshots_df), rules).flagged
    lagged_df = flagged_df.withColumns(
        {
            f"was_{rule.flag}": lag(rule.flag, default=False).over(
                _order_history_window()
            )
            for rule in rules
        }
    )
    changed = {
        rule.rule_id: col(rule.flag) != col(f"was_{rule.flag}") for rule in rules
    }
    per_rule = explode_rules(
        rules,
        failing=lambda rule: col(rule.flag),
        turned=lambda rule: changed[rule.rule_id],
    )
    transitions_df = (
        lagged_df.filter(greatest(*changed.values()))
        .select("order_id", "snapshot_date", per_rule)
        .filter("turned")
    )
    repair_date = lead("snapshot_date").over(
        Window.partitionBy("order_id", "rule_id").orderBy("snapshot_date")
    )
    episodes_df = transitions_df.withColumn(
        "days", datediff(repair_date, "snapshot_date")
    ).filter("failing")
    all_rules_df = generate_constant_rows(
        snapshots_df.sparkSession, explode_rules(rules)
    )
    return (
        stack([episodes_df, all_rules_df])
        .groupBy("rule_id")
        .agg(
            count("failing").alias("episodes"),
            count("days").alias("repaired"),
            (count("failing") - count("days")).alias("still_open"),
            avg("days").alias("mean_days"),
            median("days").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def _order_history_window() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("snapshot_date")
