"""Unambiguous repairs for raw order records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from rowproof.functions.parsing import matches, parse_date, parse_number
from rowproof.functions.text import ascii_upper, strip_to_null
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy


def normalize_fields(policy: OrderPolicy = STANDARD_POLICY) -> dict[str, Column]:
    """Return an idempotent normalization expression for each order field.

    Handles surrounding whitespace, ID and status casing, slash-separated dates and decimal commas.
    """
    trimmed = {field: strip_to_null(col(field)) for field in ORDER_FIELDS}
    reordered_date = regexp_replace(
        trimmed["order_date"], r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
    )
    canonical_statuses = [
        when(trimmed["status"].rlike(rf"(?i)\A\Q{status}\E\z"), status)
        for status in policy.statuses
    ]
    return {
        "order_id": ascii_upper(trimmed["order_id"]),
        "customer_id": trimmed["customer_id"],
        "order_date": regexp_replace(
            reordered_date, r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"
        ),
        "amount": regexp_replace(
            trimmed["amount"], r"\A([0-9]+),([0-9]{1,2})\z", "$1.$2"
        ),
        "status": coalesce(*canonical_statuses, trimmed["status"]),
    }


def realign_shifted_fields(
    orders: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find records whose values are all shifted one column LEFT or RIGHT and return them realigned.

    A record is shifted if realigning it yields a parseable date and amount, plus a valid status or order ID.
    The value shifted out of the record cannot be recovered and is set to null.
    """
    columns = [col(field) for field in ORDER_FIELDS]
    from_left = dict(zip(ORDER_FIELDS, [lit(None), *columns]))
    from_right = dict(zip(ORDER_FIELDS, [*columns[1:], lit(None)]))

    def has_date_and_amount(fields: dict[str, Column]) -> Column:
        return (
            parse_date(fields["order_date"]).isNotNull()
            & parse_number(fields["amount"]).isNotNull()
        )

    is_shifted_left = from_left["status"].isin(*policy.statuses) & has_date_and_amount(
        from_left
    )
    is_shifted_right = matches(
        from_right["order_id"], policy.id_pattern
    ) & has_date_and_amount(from_right)
    return orders.filter(is_shifted_left | is_shifted_right).select(
        "row_num",
        when(is_shifted_left, "LEFT").otherwise("RIGHT").alias("slipped"),
        *[
            when(is_shifted_left, from_left[field])
            .otherwise(from_right[field])
            .alias(field)
            for field in ORDER_FIELDS
        ],
    )
