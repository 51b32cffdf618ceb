"""Duplicate detection for orders and uploaded files, by identifier or by content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
)

from rowproof.operators.components import assign_clusters
from rowproof.operators.ordered import with_running_aggregates
from rowproof.operators.skew import with_group_aggregates
from rowproof.orders import (
    ORDER_VALUES,
    STANDARD_POLICY,
    OrderPolicy,
    with_typed_values,
)
from rowproof.sources.landing import get_latest_uploads, filter_raw_files
from rowproof.sources.scratch import materialize

CONTENT_FIELDS = ("customer_id", "order_date", "amount")


def find_duplicate_ids(
    orders_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each repeat of a well-formed order ID and whether its values match the first occurrence."""
    well_formed_df = orders_df.filter(policy.id_is_well_formed()).select(
        "row_num", "order_id", struct(*ORDER_VALUES).alias("values")
    )
    aggs = {"first_row_num": F.min("row_num"), "occurrences": count("*")}
    dupes_df = materialize(
        with_group_aggregates(
            well_formed_df, ["order_id"], "row_num", aggs, how="inner"
        )
    )
    compared_df = with_group_aggregates(
        dupes_df, ["order_id"], "row_num", {"first": min_by("values", "row_num")}
    )
    return compared_df.filter(col("row_num") > col("first_row_num")).select(
        "row_num",
        "order_id",
        *aggs,
        (col("values") == col("first")).alias("same_as_first")
    )


def find_near_duplicates(
    valid_orders_df: DataFrame, tolerance_days: int = 3
) -> DataFrame:
    """Find orders with the same customer and amount as an earlier order dated within ``tolerance_days``.

    To avoid a pairwise self-join, each order is exploded to every day in its tolerance range. The
    running count on the order's own date then gives its earlier matches. Only orders that share a
    customer and amount with another order are exploded.
    """
    key_cols = ["customer_id", "amount"]
    orders_df = materialize(
        with_typed_values(valid_orders_df).select(
            "row_num", "order_id", *CONTENT_FIELDS
        )
    )
    candidates_df = with_group_aggregates(
        orders_df, key_cols, "row_num", {}, how="inner"
    )
    date_range = sequence(
        date_sub("order_date", tolerance_days), date_add("order_date", tolerance_days)
    )
    counts_df = with_running_aggregates(
        candidates_df.withColumn("day", explode(date_range)),
        ["row_num"],
        within=[*key_cols, "day"],
        sums={"earlier_matches": lit(1)},
        minima={"first_match_row_num": col("row_num")},
    )
    matched_df = counts_df.filter(
        (col("day") == col("order_date")) & (col("earlier_matches") > 0)
    )
    return matched_df.select(
        "row_num", "order_id", "customer_id", "first_match_row_num", "earlier_matches"
    )


def cluster_linked_records(
    orders_df: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Cluster records linked by the same well-formed ID or the same customer, date and amount."""
    id_edges = _get_group_memberships(
        orders_df.filter(policy.id_is_well_formed()), ["order_id"]
    )
    content_edges = _get_group_memberships(
        with_typed_values(orders_df).dropna(subset=CONTENT_FIELDS), CONTENT_FIELDS
    )
    return assign_clusters(id_edges.unionByName(content_edges))


def find_duplicate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Find raw files whose content was already uploaded under a different object key.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digests_df = filter_raw_files(uploads_df).select(
        "upload_id",
        "object_key",
        "uploaded_at",
        sha2("content_text", 256).alias("digest"),
    )
    aggs = {
        "original_key": min_by("object_key", struct("uploaded_at", "upload_id")),
        "copies": count("*"),
    }
    dupes_df = with_group_aggregates(
        get_latest_uploads(materialize(digests_df)),
        ["digest"],
        "upload_id",
        aggs,
        how="inner",
    )
    return dupes_df.filter(col("object_key") != col("original_key")).select(
        "object_key", *aggs
    )


def _get_group_memberships(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Map each row with a duplicated key to the first row that has that key."""
    linked_df = with_group_aggregates(
        df, key_cols, "row_num", {"first": F.min("row_num")}, how="inner"
    )
    return linked_df.select("row_num", "first")
