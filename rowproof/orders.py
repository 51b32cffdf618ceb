"""Order schemas and the ten standard validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, substr

from rowproof.functions.parsing import matches, parse_date, parse_number
from rowproof.operators import rules as tests
from rowproof.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    UNIQUENESS,
    VALIDITY,
    Rule,
)
from rowproof.operators.validation import Validation, validate

ORDER_VALUES = ("customer_id", "order_date", "amount", "status")
ORDER_FIELDS = ("order_id", *ORDER_VALUES)
ID_PREFIX = "ORD"

FIELDS_SCHEMA = "order_id STRING, customer_id STRING, order_date STRING, amount STRING, status STRING"
BATCH_SCHEMA = f"row_num BIGINT, {FIELDS_SCHEMA}"
FEED_SCHEMA = f"{BATCH_SCHEMA}, feed STRING, sent_at TIMESTAMP_NTZ"
SNAPSHOT_SCHEMA = f"snapshot_date DATE, {BATCH_SCHEMA}"
TYPED_VALUES_SCHEMA = (
    "customer_id STRING, order_date DATE, amount DOUBLE, status STRING"
)

CLEAN_SCHEMA = "order_id STRING, customer_id STRING, order_date STRING, amount DOUBLE, status STRING"
LOG_SCHEMA = f"row_num BIGINT, rule_id STRING, rule_name STRING, dimension STRING, {FIELDS_SCHEMA}"
SUMMARY_SCHEMA = (
    "rule_id STRING, rule_name STRING, dimension STRING, failed_count BIGINT"
)
RUN_SCHEMA = (
    "run_timestamp TIMESTAMP_NTZ, total_records BIGINT, valid_records BIGINT, failed_records BIGINT, "
    "data_quality_pct DOUBLE"
)


@dataclass(frozen=True)
class OrderPolicy:
    """Settings shared by row-level rules and table-level checks to keep them consistent."""

    id_digits: int = 9
    as_of: date = date(2026, 9, 1)
    statuses: tuple[str, ...] = ("Pending", "Shipped", "Delivered", "Cancelled")

    @property
    def id_pattern(self) -> str:
        return f"{ID_PREFIX}[0-9]{{{self.id_digits}}}"

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The standard rule suite. A null order id passes every rule, and each field fails at most one."""
        return (
            Rule(
                "R01", "NULL_ORDER_DATE", COMPLETENESS, "order_date", tests.not_null()
            ),
            Rule(
                "R02", "NULL_CUSTOMER_ID", COMPLETENESS, "customer_id", tests.not_null()
            ),
            Rule("R03", "NULL_AMOUNT", COMPLETENESS, "amount", tests.not_null()),
            Rule(
                "R04",
                "INVALID_ORDER_ID",
                VALIDITY,
                "order_id",
                tests.pattern(self.id_pattern),
            ),
            Rule(
                "R05",
                "DUPLICATE_ORDER_ID",
                UNIQUENESS,
                "order_id",
                tests.Unique(self.id_pattern),
            ),
            Rule("R06", "INVALID_DATE", VALIDITY, "order_date", tests.valid_date()),
            Rule(
                "R07",
                "FUTURE_DATE",
                VALIDITY,
                "order_date",
                tests.not_after(self.as_of),
            ),
            Rule("R08", "NEGATIVE_AMOUNT", ACCURACY, "amount", tests.above(0)),
            Rule("R09", "AMOUNT_NOT_NUMERIC", CONSISTENCY, "amount", tests.numeric()),
            Rule(
                "R10", "INVALID_STATUS", VALIDITY, "status", tests.one_of(self.statuses)
            ),
        )

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        """The rules that evaluate each row independently, and so also work on samples and streams."""
        return tuple(rule for rule in self.rules if not rule.compares_rows)

    def id_is_well_formed(self) -> Column:
        return matches(col("order_id"), self.id_pattern)

    def validate(
        self, orders_df: DataFrame, batch_by: Sequence[str] = ()
    ) -> Validation:
        """Apply the standard rule suite to orders that have a ``row_num`` column."""
        return validate(orders_df, self.rules, batch_by=batch_by)

    def validate_snapshots(self, snapshots_df: DataFrame) -> Validation:
        """Apply the standard rule suite to each ``snapshot_date`` independently."""
        return self.validate(snapshots_df, ["snapshot_date"])

    def sightings(
        self, snapshots_df: DataFrame, fields: Sequence[str] = ORDER_VALUES
    ) -> DataFrame:
        """Deduplicate each snapshot by well-formed order id, keeping ``fields`` from the first row.

        This leaves one row per order and date, so a window over an order is bounded by the number of dates.
        """
        first_row = min_by(struct(*fields), "row_num").alias("first")
        well_formed_df = snapshots_df.filter(self.id_is_well_formed())
        return (
            well_formed_df.groupBy("snapshot_date", "order_id")
            .agg(first_row)
            .select("snapshot_date", "order_id", "first.*")
        )


STANDARD_POLICY = OrderPolicy()


def order_number() -> Column:
    """Extract the numeric part of a well-formed ``order_id``."""
    return substr("order_id", lit(len(ID_PREFIX) + 1)).try_cast("long")


def with_typed_values(orders_df: DataFrame) -> DataFrame:
    """Replace the ``order_date`` and ``amount`` strings with their parsed values."""
    return orders_df.withColumns(
        {
            "order_date": parse_date(col("order_date")),
            "amount": parse_number(col("amount")),
        }
    )


def to_clean_schema(valid_df: DataFrame) -> DataFrame:
    """Convert valid orders to the clean schema: parse ``amount``, drop ``row_num`` and keep the date as a string."""
    return valid_df.withColumn("amount", parse_number(col("amount"))).drop("row_num")


def get_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct ``snapshot_date`` values in ascending order."""
    return sorted(
        row.snapshot_date
        for row in snapshots_df.select("snapshot_date").distinct().collect()
    )
