"""Ranking, running aggregates and top-N queries that avoid sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from rowproof.operators.skew import join_null_safe
from rowproof.sources.scratch import materialize

BLOCK = "_block"
NO_AGGREGATES: Mapping[str, Column] = MappingProxyType({})


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[str],
    *,
    within: Sequence[str] = (),
    sums: Mapping[str, Column] = NO_AGGREGATES,
    minima: Mapping[str, Column] = NO_AGGREGATES,
    maxima: Mapping[str, Column] = NO_AGGREGATES,
) -> DataFrame:
    """Add running sums, minima and maxima within each group, excluding the current row.

    ``order_by`` must be unique within a group. The first row gets 0 for sums and null for minima and maxima.

    Rows are range-partitioned into equal-sized blocks and materialized so that later steps see the
    same boundaries. A window runs within each block and is combined with the carry-over from preceding
    blocks. Only groups that span a block boundary have a carry-over, so the broadcast table has fewer
    rows than there are shuffle partitions.
    """
    agg_specs = ((F.sum, sums), (F.min, minima), (F.max, maxima))
    agg_funcs = {name: agg_func for agg_func, columns in agg_specs for name in columns}
    values_df = rows.withColumns({**sums, **minima, **maxima})
    blocks = materialize(
        values_df.repartitionByRange(*within, *order_by).withColumn(
            BLOCK, spark_partition_id()
        )
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding) for name, agg_func in agg_funcs.items()
        }

    cross_block_window = Window.partitionBy(*within).orderBy(BLOCK)
    carry_df = (
        blocks.groupBy(*within, BLOCK)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .withColumns(
            {
                "_place": row_number().over(cross_block_window),
                **aggregate_preceding(cross_block_window),
            }
        )
        .filter(col("_place") > 1)
        .select(*within, BLOCK, struct(*agg_funcs).alias("_carried"))
    )
    partial_df = blocks.withColumns(
        aggregate_preceding(Window.partitionBy(BLOCK, *within).orderBy(*order_by))
    )
    carry = col("_carried")
    return (
        join_null_safe(partial_df, broadcast(carry_df), [*within, BLOCK], "left")
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(carry[name]) for name in sums}
        )
        .withColumns({name: least(name, carry[name]) for name in minima})
        .withColumns({name: greatest(name, carry[name]) for name in maxima})
        .drop(BLOCK, "_carried")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the ``place`` column.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so a group's task
    receives at most ``n`` rows from each input partition regardless of the group's size.
    """
    ranked = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(place) <= n)
