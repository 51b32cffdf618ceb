"""Validate order line items, a typed table without row numbers, using composite-key and cross-table rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnan,
    isnull,
    lit,
    monotonically_increasing_id,
    to_date,
)

from rowproof.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    UNIQUENESS,
    VALIDITY,
    Rule,
    Unique,
    one_of,
)
from rowproof.operators.skew import join_lookup
from rowproof.operators.validation import (
    Validation,
    require_counts_reconciled,
    validate,
)
from rowproof.sources.scratch import materialize, store

LAST_SHIP_DAY = date(2001, 9, 1)
RETURN_FLAGS = ("A", "N", "R")


def build_line_item_rules(
    columns: Sequence[str], max_ship_date: date = LAST_SHIP_DAY
) -> list[Rule]:
    """Build the rules for line items enriched with ``has_order`` and ``o_orderdate`` from their order."""
    any_null = greatest(*[isnull(column) for column in columns])
    return [
        Rule("L01", "NULL_COLUMN", COMPLETENESS, "l_orderkey", lambda _: any_null),
        Rule(
            "L02",
            "DUPLICATE_LINE",
            UNIQUENESS,
            "l_linenumber",
            Unique(within=("l_orderkey",)),
        ),
        Rule(
            "L03",
            "INVALID_QUANTITY",
            ACCURACY,
            "l_quantity",
            lambda quantity: isnan(quantity) | (quantity <= 0),
        ),
        Rule(
            "L04",
            "INVALID_DISCOUNT",
            ACCURACY,
            "l_discount",
            lambda discount: ~discount.between(0, 1),
        ),
        Rule(
            "L05", "INVALID_RETURN_FLAG", VALIDITY, "l_returnflag", one_of(RETURN_FLAGS)
        ),
        Rule(
            "L06",
            "FUTURE_SHIP_DATE",
            VALIDITY,
            "l_shipdate",
            lambda ship_date: to_date(ship_date) > max_ship_date,
        ),
        Rule(
            "L07",
            "UNKNOWN_ORDER",
            CONSISTENCY,
            "l_orderkey",
            lambda _: isnull("has_order"),
        ),
        Rule(
            "L08",
            "SHIPPED_BEFORE_ORDER",
            CONSISTENCY,
            "l_shipdate",
            lambda ship_date: ship_date < col("o_orderdate"),
        ),
    ]


def validate_lines(
    lines_df: DataFrame, orders_df: DataFrame, folder: str
) -> Validation:
    """Validate line items and write ``folder/valid`` and ``folder/failures``, raising if counts do not reconcile.

    Line items can be exact duplicates, so each gets a surrogate id. The ids are materialized
    immediately because they are nondeterministic and could change on recomputation, such as a task retry.
    """
    order_dates_df = orders_df.select(
        col("o_orderkey").alias("l_orderkey"),
        "o_orderdate",
        lit(True).alias("has_order"),
    )
    enriched_df = join_lookup(lines_df, order_dates_df, ["l_orderkey"])
    with_ids_df = materialize(
        enriched_df.withColumn("line_id", monotonically_increasing_id())
    )
    validation = validate(
        with_ids_df, build_line_item_rules(lines_df.columns), row_id="line_id"
    ).stored()
    valid_df = store(
        validation.valid_rows().select(*lines_df.columns), f"{folder}/valid"
    )
    log_df = store(validation.failure_log(*lines_df.columns), f"{folder}/failures")
    require_counts_reconciled(lines_df, valid_df, log_df, "line_id")
    return validation
