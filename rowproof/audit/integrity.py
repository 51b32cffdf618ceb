"""Referential integrity checks between child and parent tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from rowproof.functions.ratios import verdict
from rowproof.operators.tally import union_and_sum, stack


@dataclass(frozen=True)
class ForeignKey:
    """A child table column that references the key of a parent table."""

    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str


def audit_foreign_keys(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per foreign key with counts of orphans, null keys and unreferenced parents.

    Both sides are aggregated by key instead of joined row by row, so even a heavily skewed key
    shuffles only one row per map task.
    """
    return stack(_audit_foreign_key(foreign_key) for foreign_key in foreign_keys)


def _audit_foreign_key(foreign_key: ForeignKey) -> DataFrame:
    key_dfs = [
        foreign_key.child.select(
            col(foreign_key.child_column).alias("key"), lit(1).alias("children")
        ),
        foreign_key.parent.select(
            col(foreign_key.parent_column).alias("key"), lit(1).alias("parents")
        ),
    ]
    is_null_key = col("key").isNull()
    child_count = col("children")
    parent_count = col("parents")
    is_orphan = ~is_null_key & (parent_count == 0)
    count_exprs = {
        "child_rows": child_count,
        "null_keys": when(is_null_key, child_count),
        "orphan_rows": when(is_orphan, child_count),
        "orphan_keys": when(is_orphan, 1),
        "childless_parents": when(is_null_key | (child_count == 0), parent_count),
    }
    totals_df = union_and_sum(key_dfs, ["key"]).agg(
        lit(foreign_key.child_column).alias("relation"),
        *[zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items()],
    )
    return totals_df.withColumn("result", verdict(col("orphan_rows") == 0))
