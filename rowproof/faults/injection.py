"""Inject known defects into valid orders: exact quotas, at most one defect per row, reproducible from a seed."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rowproof.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowproof.operators.sampling import sample_exact
from rowproof.orders import ORDER_FIELDS

DUPLICATE = "DUPLICATE_ORDER_ID"
ANSWER_KEY_SCHEMA = "row_num BIGINT, defect_type STRING"

# Defect counts per 2000 rows. Each defect is named after the rule expected to detect it.
QUOTA_BASE = 2000
QUOTAS = {
    "NULL_ORDER_DATE": 10,
    "NULL_CUSTOMER_ID": 10,
    "NULL_AMOUNT": 10,
    "INVALID_DATE": 25,
    "FUTURE_DATE": 15,
    "NEGATIVE_AMOUNT": 25,
    "AMOUNT_NOT_NUMERIC": 10,
    "INVALID_ORDER_ID": 20,
    "INVALID_STATUS": 15,
    DUPLICATE: 20,
}
VALUE_QUOTAS = {
    defect: quota for defect, quota in QUOTAS.items() if defect != DUPLICATE
}
DUPLICATE_QUOTA = {DUPLICATE: QUOTAS[DUPLICATE]}


def select_defect_rows(
    rows: DataFrame, quotas: Mapping[str, int] = QUOTAS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the answer key for ``inject_defects``: ``row_num`` and ``defect_type`` of the selected rows."""
    return _DefectSampler(rows.select("row_num"), quotas, seed).victims().drop("place")


def inject_defects(
    orders_df: DataFrame, quotas: Mapping[str, int] = QUOTAS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects into the orders and add ``defect_type`` and ``donor_row_num`` columns.

    The input is scanned three times, so materialize it first if it is expensive to compute.
    """
    sampler = _DefectSampler(orders_df.select("row_num", "order_id"), quotas, seed)
    assignments_df = (
        sampler.victims()
        .join(sampler.donors(), "row_num", "left")
        .drop("place", "order_id")
    )
    field_exprs = {field: col(field) for field in ORDER_FIELDS}
    defect_values = _build_defect_values(RowRandomGenerator(seed))
    for defect in quotas:
        field, invalid_value = defect_values[defect]
        field_exprs[field] = when(
            col("defect_type") == defect, invalid_value
        ).otherwise(field_exprs[field])
    return (
        orders_df.join(assignments_df, "row_num", "left")
        .withColumns(field_exprs)
        .drop("donor_id")
    )


def answer_key(corrupted_df: DataFrame) -> DataFrame:
    """Return the row number and defect type of every corrupted row."""
    return corrupted_df.select("row_num", "defect_type").dropna()


def _build_defect_values(rng: RowRandomGenerator) -> dict[str, tuple[str, Column]]:
    """Map each defect type to its target field and replacement value."""
    return {
        "NULL_ORDER_DATE": ("order_date", lit(None)),
        "NULL_CUSTOMER_ID": ("customer_id", lit(None)),
        "NULL_AMOUNT": ("amount", lit(None)),
        "INVALID_DATE": (
            "order_date",
            rng.choice("bad date", ["2026-13-45", "not_a_date", "31/02/2026"]),
        ),
        "FUTURE_DATE": ("order_date", rng.date_text("future date", "2026-12-01", 90)),
        "NEGATIVE_AMOUNT": ("amount", rng.amount_text("negative amount", -500, -10)),
        "AMOUNT_NOT_NUMERIC": ("amount", lit("abc")),
        "INVALID_ORDER_ID": (
            "order_id",
            rng.choice("bad id", ["ORD-XYZ", "12345", "ORDER7"]),
        ),
        "INVALID_STATUS": (
            "status",
            rng.choice("bad status", ["Unknown", "Returnd", "???"]),
        ),
        DUPLICATE: ("order_id", col("donor_id")),
    }


class _DefectSampler:
    """Rank rows randomly, assigning the first ranks to each defect type in turn and the next to the donor pool."""

    def __init__(self, rows: DataFrame, quotas: Mapping[str, int], seed: int):
        if sum(quotas.values()) >= QUOTA_BASE:
            raise ValueError(
                f"The quotas must leave some of every {QUOTA_BASE} rows undamaged"
            )
        row_count = rows.count()
        self.draws = RowRandomGenerator(seed)
        self.sizes = {
            defect: row_count * quota // QUOTA_BASE for defect, quota in quotas.items()
        }
        self.damaged = sum(self.sizes.values())
        self.undamaged = row_count - self.damaged
        self.pool = min(self.sizes.get(DUPLICATE, 0), self.undamaged)
        self.drawn = sample_exact(rows, self.damaged + self.pool, row_count, self.draws)

    def victims(self) -> DataFrame:
        upper_bounds = zip(self.sizes, accumulate(self.sizes.values()))
        defect_type = coalesce(
            *[when(col("place") < bound, defect) for defect, bound in upper_bounds]
        )
        return self.drawn.filter(col("place") < self.damaged).withColumn(
            "defect_type", defect_type
        )

    def donors(self) -> DataFrame:
        """For each row selected as a duplicate, sample (with replacement) an uncorrupted row to copy the id from.

        Each such row gets a random index below the uncorrupted row count. The index-to-row mapping is
        arbitrary, so the sampled indices are mapped onto the donor pool to avoid ranking the other rows.
        """
        defects = list(self.sizes)
        preceding_defects = (
            defects[: defects.index(DUPLICATE)] if DUPLICATE in defects else []
        )
        donor_index = self.draws.integer("donor", 0, max(self.undamaged - 1, 0))
        if self.pool < self.undamaged:
            donor_index = F.min("place").over(Window.partitionBy(donor_index)) - sum(
                self.sizes[defect] for defect in preceding_defects
            )
        duplicates_df = self.victims().filter(col("defect_type") == DUPLICATE)
        donors_df = self.drawn.withColumnsRenamed(
            {"row_num": "donor_row_num", "order_id": "donor_id"}
        )
        return (
            duplicates_df.select("row_num", (donor_index + self.damaged).alias("place"))
            .join(donors_df, "place")
            .drop("place")
        )
