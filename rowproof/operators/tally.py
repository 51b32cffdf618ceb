"""Helpers for counting values and combining counts and totals across DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``value``, including null, per ``field_name`` in a single scan."""
    return (
        df.unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )


def generate_constant_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Generate rows from constant expressions, so a report can include groups that have no data."""
    return spark.range(1, numPartitions=1).select(*columns)


def counts_to_dataframe(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Convert precomputed counts to a single-row DataFrame shaped like an aggregation result."""
    return generate_constant_rows(
        spark, *[lit(count).cast("long").alias(name) for name, count in counts.items()]
    )


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames and sum non-key columns per key, emulating an N-way full outer join in one shuffle.

    Null keys are grouped like any other value, and empty ``keys`` yields exactly one row. Missing
    counts (integral columns) default to 0; other missing totals stay null.
    """
    union_df = stack(dfs)
    measures = [field for field in union_df.schema if field.name not in keys]
    count_columns = [
        field.name for field in measures if isinstance(field.dataType, IntegralType)
    ]
    totals_df = union_df.groupBy(*keys).agg(
        *[F.sum(field.name).alias(field.name) for field in measures]
    )
    return totals_df.fillna(0, subset=count_columns)
