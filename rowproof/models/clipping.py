"""Compute plausible amount limits per feed by iterative three-sigma clipping.

One scan per iteration would require dozens of scans. Instead, each scan aggregates a feed's retained
amounts into a bounded-size histogram, and outliers are removed bin by bin while every limit falls
between bins. When a limit falls inside a bin, the next scan re-bins the remaining range. The
result is exact and takes only a few scans.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from rowproof.functions.parsing import parse_number
from rowproof.operators.skew import find_hot_keys, join_lookup
from rowproof.operators.tally import stack
from rowproof.sources.scratch import materialize

CLIP_SIGMAS = 3
MAX_AMOUNT = 1e22
# Retain amounts exactly on the limit, even if floating-point error puts them just outside it.
ROUNDING_TOLERANCE = 1e-12

MAX_BINS = 2**19
# Number of bins merged into one near the mean, where most amounts lie but limits rarely fall.
CORE_BIN_WIDTH = 512
CORE_SIGMAS = 2

PROGRESS_SCHEMA = (
    "feed STRING, kept_count BIGINT, outlier_count BIGINT, rounds INT, mean_amount DOUBLE, stddev_amount DOUBLE, "
    "amounts BIGINT, low DOUBLE, high DOUBLE, settled BOOLEAN"
)


def compute_clipped_limits(orders: DataFrame) -> DataFrame:
    """Return the sigma-clipped mean, standard deviation and upper limit of each feed's positive amounts."""
    amount = col("amount")
    parsed = orders.select("feed", parse_number(amount).alias("amount"))
    amounts = materialize(parsed).where((amount > 0) & (amount < MAX_AMOUNT))
    pending = amounts.groupBy("feed").agg(
        lit(0).alias("rounds"),
        avg(amount).alias("mean_amount"),
        stddev_pop(amount).alias("stddev_amount"),
        count("*").alias("amounts"),
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
    )
    pending = materialize(pending)
    converged = []
    hot_keys = find_hot_keys(amounts, ["feed"])
    while not converged or not pending.isEmpty():
        progress = materialize(
            _sigma_clip(_build_histograms(amounts, pending, hot_keys))
        )
        converged.append(progress.where("settled"))
        pending = progress.where(~col("settled"))
    upper_limit = col("mean_amount") + CLIP_SIGMAS * col("stddev_amount")
    return (
        stack(converged)
        .withColumn("upper_limit", upper_limit)
        .drop("amounts", "low", "high", "settled")
    )


def _build_histograms(
    amounts: DataFrame, feed_stats: DataFrame, hot_keys: list[int]
) -> DataFrame:
    amount = col("amount")
    low = col("low")
    high = col("high")
    fine_bin = floor(try_divide(amount - low, high - low) * MAX_BINS)
    in_core = F.abs(amount - col("mean_amount")) < CORE_SIGMAS * col("stddev_amount")
    bin_number = (
        when(in_core, fine_bin - fine_bin % CORE_BIN_WIDTH)
        .otherwise(fine_bin)
        .alias("bin")
    )
    in_range_df = join_lookup(amounts, feed_stats, ["feed"], "inner", hot_keys).where(
        amount.between(low, high)
    )
    all_equal = F.min(amount) == F.max(amount)
    return in_range_df.groupBy("feed", "amounts", "rounds", bin_number).agg(
        count("*").alias("rows"),
        when(all_equal, F.min(amount)).otherwise(avg(amount)).alias("centre"),
        when(all_equal, 0.0).otherwise(var_pop(amount)).alias("variance"),
        F.min(amount).alias("least"),
        F.max(amount).alias("greatest"),
    )


def _sigma_clip(histograms: DataFrame) -> DataFrame:
    def clip_feed(bins):
        feed, total_count, rounds = bins.iloc[0][["feed", "amounts", "rounds"]]
        while True:
            min_amount = bins["least"].min()
            max_amount = bins["greatest"].max()
            mean = np.clip(
                np.average(bins["centre"], weights=bins["rows"]), min_amount, max_amount
            )
            squared_deviations = bins["variance"] + (bins["centre"] - mean) ** 2
            stddev = np.sqrt(np.average(squared_deviations, weights=bins["rows"]))
            max_deviation = CLIP_SIGMAS * stddev * (1 + ROUNDING_TOLERANCE)
            low = max(min_amount, mean - max_deviation)
            high = min(max_amount, mean + max_deviation)
            inside = (bins["least"] >= low) & (bins["greatest"] <= high)
            outside = (bins["greatest"] < low) | (bins["least"] > high)
            converged = inside.all()
            rounds += not converged
            if converged or not (inside | outside).all():
                kept_count = bins["rows"].sum()
                progress = (
                    feed,
                    kept_count,
                    total_count - kept_count,
                    rounds,
                    mean,
                    stddev,
                    total_count,
                    low,
                    high,
                    converged,
                )
                return pd.DataFrame([progress])
            bins = bins[inside]

    return histograms.groupBy("feed").applyInPandas(clip_feed, PROGRESS_SCHEMA)
