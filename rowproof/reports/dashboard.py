"""Aggregate tables for a data quality dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    expr,
    greatest,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from rowproof.functions.parsing import parse_number
from rowproof.functions.ratios import percent
from rowproof.operators.ordered import with_running_aggregates
from rowproof.operators.rules import COMPLETENESS, UNIQUENESS, Rule
from rowproof.operators.skew import join_lookup
from rowproof.operators.tally import union_and_sum
from rowproof.operators.validation import (
    RECORD_COUNTS,
    RULE_COLUMNS,
    Validation,
    data_quality_pct,
    sum_rule_failures,
    most_failed_rule_id,
    explode_rules,
)

TREND_HOURS = 168


def scorecard(validation: Validation) -> DataFrame:
    """Return summary metrics per batch, including Uniqueness and Completeness violation counts."""
    rules_by_dimension = _group_rules_by_dimension(validation)
    return validation.counts().select(
        *validation.batch_by,
        *RECORD_COUNTS,
        data_quality_pct(),
        sum_rule_failures(rules_by_dimension.get(UNIQUENESS, [])).alias(
            "duplicate_count"
        ),
        sum_rule_failures(rules_by_dimension.get(COMPLETENESS, [])).alias(
            "missing_value_count"
        ),
    )


def failed_rules(validation: Validation) -> DataFrame:
    """Rank the failed rules by descending failure count, with each rule's share of all violations."""
    counts_df = validation.counts(sole_causes=True)
    rule_metrics = explode_rules(
        validation.rules,
        failed_count=lambda rule: zeroifnull(F.sum(rule.flag)),
        sole_cause_rows=lambda rule: zeroifnull(F.sum(rule.sole_flag)),
    )
    failed_df = counts_df.agg(
        rule_metrics, F.sum("violations").alias("violations")
    ).filter(col("failed_count") > 0)
    # An unpartitioned window is safe here because there is only one row per rule.
    rank_window = Window.orderBy(desc("failed_count"), "rule_id")
    return failed_df.select(
        *RULE_COLUMNS,
        row_number().over(rank_window).alias("place"),
        "failed_count",
        "sole_cause_rows",
        (col("failed_count") / col("violations")).alias("share"),
        (F.sum("failed_count").over(rank_window) / col("violations")).alias(
            "cumulative_share"
        ),
    )


def summarize_by_dimension(validation: Validation) -> DataFrame:
    """Return each quality dimension's score and the sum of positive order amounts on its failed rows."""
    amounts_df = validation.flagged.withColumn(
        "value", when(validation.any_failed, parse_number(col("amount")))
    )
    scores = []
    for dimension, rules in _group_rules_by_dimension(validation).items():
        has_failure = sum_rule_failures(rules) > 0
        amount_at_risk = when(has_failure & (col("value") > 0), col("value"))
        scores.append(
            struct(
                lit(dimension).alias("dimension"),
                zeroifnull(F.sum(sum_rule_failures(rules))).alias("violations"),
                count_if(has_failure).alias("failed_rows"),
                percent(count_if(~has_failure), count("*")).alias("score_pct"),
                zeroifnull(F.sum(amount_at_risk)).alias("amount_at_risk"),
            )
        )
    return amounts_df.agg(array(*scores).alias("scores")).select(inline("scores"))


def summarize_by_feed_and_month(validation: Validation) -> DataFrame:
    """Return quality metrics per feed and sent month. ``grain`` distinguishes subtotals from null groups.

    Rows are pre-aggregated by feed, month and failing customer, so the cube expands counts instead of raw rows.
    """
    counts_df = validation.counts(
        "feed",
        trunc(to_date("sent_at"), "month").alias("sent_month"),
        when(validation.any_failed, col("customer_id")).alias("failing_customer"),
    )
    grain = element_at(
        lit(["feed_month", "feed", "month", "all"]), grouping_id().cast("int") + 1
    )
    cube_df = counts_df.cube("feed", "sent_month").agg(
        grain.alias("grain"),
        *[F.sum(name).alias(name) for name in RECORD_COUNTS],
        count_distinct("failing_customer").alias("affected_customers"),
    )
    quality_pct = percent(col("valid_records"), col("total_records")).alias(
        "quality_pct"
    )
    return cube_df.select(
        "grain", "feed", "sent_month", *RECORD_COUNTS, "affected_customers", quality_pct
    )


def get_top_failing_customers(validation: Validation, limit: int = 100) -> DataFrame:
    """Return the customers with the most failed rows, along with each one's most frequently failed rule."""
    counts_df = validation.counts("customer_id").filter(
        col("customer_id").isNotNull() & (col("failed_records") > 0)
    )
    sort_order = [desc("failed_records"), asc("customer_id")]
    top_customers_df = counts_df.orderBy(*sort_order).limit(limit)
    return top_customers_df.select(
        "customer_id",
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "total_records",
        "failed_records",
        (col("failed_records") / col("total_records")).alias("failure_rate"),
        most_failed_rule_id(validation.rules).alias("top_rule_id"),
    )


def compute_quality_trend(runs_df: DataFrame) -> DataFrame:
    """Return each run with its chronological rank and the record-weighted quality of the trailing week.

    Each run adds its counts at its own timestamp and subtracts them 168 hours later. A cumulative
    sum of these deltas gives the rolling weekly metrics without a sliding frame or a range join.
    """
    metrics = {
        "week_runs": lit(1),
        "week_valid": col("valid_records"),
        "week_total": col("total_records"),
    }
    increments_df = runs_df.select(
        "run_timestamp",
        lit(1).alias("runs"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    decrements_df = runs_df.select(
        (col("run_timestamp") + expr(f"INTERVAL {TREND_HOURS} HOURS")).alias(
            "run_timestamp"
        ),
        *[(-metric).alias(name) for name, metric in metrics.items()],
    )
    deltas_df = union_and_sum([increments_df, decrements_df], ["run_timestamp"])
    cumulative_df = with_running_aggregates(
        deltas_df,
        ["run_timestamp"],
        sums={f"earlier_{name}": col(name) for name in ("runs", *metrics)},
    )
    weekly_totals = {name: col(f"earlier_{name}") + col(name) for name in metrics}
    trend_df = cumulative_df.filter(col("runs") > 0).select(
        "run_timestamp",
        (col("earlier_runs") + 1).alias("run_rank"),
        weekly_totals["week_runs"].alias("week_runs"),
        percent(weekly_totals["week_valid"], weekly_totals["week_total"]).alias(
            "week_quality_pct"
        ),
    )
    return join_lookup(runs_df, trend_df, ["run_timestamp"])


def summarize_late_arrivals(orders_df: DataFrame) -> DataFrame:
    """Count the records that arrive out of ``sent_at`` order within each feed, and report the maximum delay.

    ``watermark_hours`` is the feed's maximum lag behind the latest event time seen across all feeds. A
    stream over all feeds needs a watermark of that length to avoid dropping this feed's records.
    """
    epoch_seconds = (col("sent_at") - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    df = orders_df.dropna(subset="sent_at").select(
        "row_num", "feed", epoch_seconds.alias("seconds")
    )
    df = with_running_aggregates(
        df, ["row_num"], maxima={"newest_of_all": col("seconds")}
    )
    df = with_running_aggregates(
        df, ["row_num"], within=["feed"], maxima={"newest_of_feed": col("seconds")}
    )

    def compute_lag_hours(max_time_col: str) -> Column:
        return (
            greatest(col(max_time_col) - col("seconds"), lit(0)).cast("double") / 3600
        )

    hours_late = compute_lag_hours("newest_of_feed")
    return df.groupBy("feed").agg(
        count("*").alias("timed_records"),
        count_if(hours_late > 0).alias("late_records"),
        count_if(hours_late >= 24).alias("day_late_records"),
        F.max(hours_late).alias("max_hours_late"),
        F.max(compute_lag_hours("newest_of_all")).alias("watermark_hours"),
    )


def _group_rules_by_dimension(validation: Validation) -> dict[str, list[Rule]]:
    rules_by_dimension: dict[str, list[Rule]] = {}
    for rule in validation.rules:
        rules_by_dimension.setdefault(rule.dimension, []).append(rule)
    return rules_by_dimension
