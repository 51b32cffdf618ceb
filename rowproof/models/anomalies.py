"""Unsupervised anomaly scoring of new orders against previously accepted orders.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): the sum of the
negative log relative frequencies of an order's feature values. Bad values are rare among accepted
orders, so they still score as anomalous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    log10,
    xxhash64,
    year,
    zeroifnull,
)

from rowproof.functions.parsing import finite_or_null, parse_date, parse_number
from rowproof.functions.text import shape
from rowproof.operators.skew import find_hot_keys, join_lookup
from rowproof.operators.tally import value_counts
from rowproof.sources.scratch import materialize

AMOUNT_BINS_PER_DECADE = 2


def fit_histograms(accepted_orders: DataFrame) -> DataFrame:
    """Fit the model by counting the rows of a clean table per feature and value."""
    features = _build_features(finite_or_null(col("amount")))
    counts = value_counts(accepted_orders.withColumns(features), list(features))
    return materialize(
        counts.select(col("field_name").alias("trait"), "value", "count")
    )


def score_anomalies(histograms: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` to raw orders. The score is 0 if every feature has its most frequent value."""
    features = _build_features(parse_number(col("amount")))
    scored = features_df = materialize(orders.withColumns(features))
    score = lit(0.0)
    max_counts = dict(histograms.groupBy("trait").max("count").collect())
    for feature in features:
        counts = (
            histograms.filter(col("trait") == feature)
            .select("value", "count")
            .toDF(feature, f"{feature}_rows")
        )
        scored = join_lookup(
            scored, counts, [feature], hot=find_hot_keys(features_df, [feature])
        )
        score += log(
            (max_counts.get(feature, 0) + 1) / (zeroifnull(f"{feature}_rows") + 1)
        )
    return scored.select(*orders.columns, score.alias("anomaly_score"))


def _build_features(amount: Column) -> dict[str, Column]:
    features = {
        "id_shape": shape(col("order_id")),
        "customer_shape": shape(col("customer_id")),
        "order_year": year(parse_date(col("order_date"))),
        "amount_size": floor(log10(amount) * AMOUNT_BINS_PER_DECADE),
        "status_hash": xxhash64("status"),
    }
    return {
        name: coalesce(feature.cast("string"), lit("none"))
        for name, feature in features.items()
    }
