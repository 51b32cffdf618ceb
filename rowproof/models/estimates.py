"""Fast approximate statistics from sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from rowproof.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowproof.functions.parsing import parse_number
from rowproof.operators.rules import Rule
from rowproof.operators.tally import union_and_sum
from rowproof.operators.validation import count_failures, unpivot_rule_counts

SKETCHED_KEYS = ("order_id", "customer_id")
# 2^14 registers give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def build_key_sketches(snapshots: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of each key column per snapshot.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    sketches = [
        hll_sketch_agg(when(isnotnull(key), xxhash64(key)), SKETCH_BITS).alias(key)
        for key in SKETCHED_KEYS
    ]
    return snapshots.groupBy("snapshot_date").agg(
        count("*").alias("record_count"), *sketches
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts per snapshot and trailing 7-day window from ``build_key_sketches`` output."""
    weeks = sketches.withColumn(
        "week_end", explode(sequence("snapshot_date", date_add("snapshot_date", 6)))
    )
    is_last_day = col("week_end") == col("snapshot_date")
    return (
        weeks.groupBy("week_end")
        .agg(
            F.max(when(is_last_day, col("record_count"))).alias("record_count"),
            *[
                F.max(when(is_last_day, hll_sketch_estimate(key))).alias(f"{key}s")
                for key in SKETCHED_KEYS
            ],
            *[
                hll_sketch_estimate(hll_union_agg(key)).alias(f"week_{key}s")
                for key in SKETCHED_KEYS
            ],
        )
        .dropna(subset="record_count")
        .withColumnRenamed("week_end", "snapshot_date")
    )


def estimate_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per feed. Only partial aggregates are shuffled, so large feeds do not cause skew."""
    fractions = [percentile / 100 for percentile in percentiles]
    feed_stats = (
        orders.select("feed", parse_number(col("amount")).alias("amount"))
        .groupBy("feed")
        .agg(
            count("amount").alias("amount_count"),
            percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amount"),
        )
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("percentile"), "amount"))
    return feed_stats.select("feed", "amount_count", quantiles).select(
        "feed", "percentile", "amount_count", "amount"
    )


def estimate_failure_rates(
    df: DataFrame,
    rules: Sequence[Rule],
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each rule's failure rate from a deterministic sample. Uniqueness rules need all rows and are skipped."""
    rules = [rule for rule in rules if not rule.compares_rows]
    sample_counts = count_failures(
        df.filter(RowRandomGenerator(seed).chance("quick look", fraction)), rules
    )
    counts = union_and_sum([sample_counts, df.agg(count("*").alias("total_rows"))], [])
    return unpivot_rule_counts(counts, rules, "total_rows", "total_records").select(
        "rule_id",
        "total_rows",
        col("total_records").alias("sample_rows"),
        col("failed_count").alias("sample_failed"),
        try_divide("failed_count", "total_records").alias("estimated_rate"),
    )
