"""Reconciliation metrics: counts and totals, each aggregated per load from one table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull

from rowproof.functions.money import number_to_money, text_to_money
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy


@dataclass(frozen=True)
class LoadedTables:
    """The output tables of a load, which are not assumed to be consistent with each other.

    If they contain multiple loads, ``load_key`` lists the columns that identify a load. A source row
    is then keyed by those columns and ``row_num``. ``summary`` is only required for the summary check.
    """

    raw: DataFrame
    clean: DataFrame
    log: DataFrame
    summary: DataFrame | None = None
    load_key: tuple[str, ...] = ()
    policy: OrderPolicy = STANDARD_POLICY

    @property
    def source_row(self) -> list[str]:
        return [*self.load_key, "row_num"]


def build_clean_violation_conditions(policy: OrderPolicy) -> dict[str, Column]:
    """Return the row-level violation conditions for the clean table, keyed by check name.

    Dates are compared in the column's own type. As a string, an unpadded ``2026-3-1`` sorts after
    ``2026-09-01``, which would also produce wrong results in any report that filters the same way.
    """
    return {
        "no_nulls_in_clean": greatest(*[isnull(field) for field in ORDER_FIELDS]),
        "no_non_positive_amounts_in_clean": col("amount") <= 0,
        "no_future_dates_in_clean": col("order_date") > policy.as_of.isoformat(),
        "only_valid_statuses_in_clean": ~col("status").isin(*policy.statuses),
    }


def raw_figures(tables: LoadedTables) -> DataFrame:
    """Compute ``raw_rows`` and ``raw_total`` per load."""
    return tables.raw.groupBy(*tables.load_key).agg(
        count("*").alias("raw_rows"),
        F.sum(text_to_money(col("amount"))).alias("raw_total"),
    )


def clean_figures(tables: LoadedTables) -> DataFrame:
    """Compute ``clean_rows``, ``clean_total`` and each row-level check's violation count in one scan."""
    return tables.clean.groupBy(*tables.load_key).agg(
        count("*").alias("clean_rows"),
        F.sum(number_to_money(col("amount"))).alias("clean_total"),
        *[
            count_if(condition).alias(name)
            for name, condition in build_clean_violation_conditions(
                tables.policy
            ).items()
        ],
    )


def log_figures(tables: LoadedTables) -> DataFrame:
    """Compute ``log_rows``, plus ``failed_rows`` and ``failed_total`` deduplicated by source row."""
    return (
        _aggregate_log_by_source_row(tables)
        .groupBy(*tables.load_key)
        .agg(
            F.sum("entries").alias("log_rows"),
            count("*").alias("failed_rows"),
            F.sum("amount").alias("failed_total"),
        )
    )


def orphan_figures(tables: LoadedTables) -> DataFrame:
    """Compute ``orphan_entries``, the log entry count for each source row missing from the raw table."""
    orphans_df = _aggregate_log_by_source_row(tables).join(
        tables.raw, tables.source_row, "left_anti"
    )
    return orphans_df.select(*tables.load_key, col("entries").alias("orphan_entries"))


def repeated_id_figures(tables: LoadedTables) -> DataFrame:
    """Compute ``repeated_ids``, which flags duplicate ids in a load's clean rows; all nulls count as one id."""
    id_counts_df = tables.clean.groupBy(*tables.load_key, "order_id").count()
    return id_counts_df.select(
        *tables.load_key, (col("count") > 1).cast("long").alias("repeated_ids")
    )


def summary_figures(tables: LoadedTables) -> DataFrame:
    """Compute ``wrong_counts``, which flags summary rows whose count does not match the log."""
    comparison_df = join_summary_with_log_counts(
        tables.summary, tables.log, tables.load_key
    )
    is_mismatch = col("summary_count") != col("log_count")
    return comparison_df.select(
        *tables.load_key, is_mismatch.cast("long").alias("wrong_counts")
    )


def join_summary_with_log_counts(
    summary_df: DataFrame, log_df: DataFrame, load_key: tuple[str, ...]
) -> DataFrame:
    """Full outer join the summary and log counts on load key and rule name; missing summary counts stay null."""
    join_keys = [*load_key, "rule_name"]
    summary_counts_df = summary_df.select(
        *join_keys, col("failed_count").alias("summary_count")
    )
    log_counts_df = log_df.groupBy(*join_keys).agg(count("*").alias("log_count"))
    return summary_counts_df.join(log_counts_df, join_keys, "full").fillna(
        0, subset=["log_count"]
    )


def _aggregate_log_by_source_row(tables: LoadedTables) -> DataFrame:
    return tables.log.groupBy(*tables.source_row).agg(
        count("*").alias("entries"), F.max(text_to_money(col("amount"))).alias("amount")
    )
