"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

A window over a hot key runs in a single task, and adaptive query execution (AQE) cannot split it.
These operators aggregate first to benefit from map-side combining, then join back on a salted key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SALT = "_salt"
# One salt for each bit of a bigint.
MASK_SALTS = 64

HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 20_000
HOT_KEY_SALTS = 2048
# Any key outside the top 200 accounts for at most 0.5% of the rows and is joined without salting.
MAX_HOT_KEYS = 200


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    aggregates: Mapping[str, Column],
    *,
    members: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Add group-level ``aggregates`` to each row with a duplicate key.

    Rows with a unique key get nulls, or are dropped if ``how`` is ``"inner"``. Groups are computed
    from ``members``, which defaults to ``df``.

    Each row is salted by its id, and the aggregation records each group's salts in a bitmask.
    Aggregates are replicated to only those salts, so a hot key is spread over 64 join keys while a
    two-row group needs at most two copies. Both sides are reshuffled on key and salt, giving a plan
    that AQE can split further or convert to a broadcast join based on runtime statistics.
    """
    salt = pmod(F.hash(row_id), lit(MASK_SALTS))
    aggregated_df = (
        (df if members is None else members)
        .withColumn(SALT, salt)
        .groupBy(*keys)
        .agg(
            count("*").alias("_members"),
            bit_or(F.expr(f"shiftleft(1L, {SALT})")).alias("_mask"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
    replicated_df = (
        aggregated_df.filter(col("_members") > 1)
        .withColumn(SALT, explode(sequence(lit(0), lit(MASK_SALTS - 1))))
        .filter(getbit("_mask", SALT) == 1)
        .drop("_members", "_mask")
    )
    return join_null_safe(
        df.withColumn(SALT, salt), replicated_df, [*keys, SALT], how
    ).drop(SALT)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Detect hot keys by sampling and return their hashes."""
    key_counts_df = (
        df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    hot_keys_df = key_counts_df.filter(
        col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row.key_hash for row in hot_keys_df.take(MAX_HOT_KEYS)]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality.

    Hot keys are salted by input partition id to preserve the input's distribution, and their lookup
    rows are replicated to every salt. The choice of hot keys affects only partitioning, never the
    result. Jobs that join the same DataFrame repeatedly can call ``find_hot_keys`` once and pass ``hot``.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return join_null_safe(df, lookup_df, keys, how)
    # Cast to the left side's types so that equal keys hash identically on both sides.
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    num_salts = when(key_hash.isin(*hot), HOT_KEY_SALTS).otherwise(1)
    salted_df = df.withColumn(SALT, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted_df, replicated_df, [*keys, SALT], how).drop(SALT)
