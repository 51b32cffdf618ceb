"""A classifier, trained on ground-truth labels, that predicts the probability that a row is defective.

The features are boolean defect indicators, including some that no rule checks. Rows with identical
features are aggregated into counts before training, so a single scan reduces input of any size to a
small weighted table for logistic regression to iterate over.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, to_date, xxhash64

from rowproof.functions.parsing import matches, parse_date, parse_number
from rowproof.operators.skew import with_group_aggregates
from rowproof.operators.tally import stack
from rowproof.orders import STANDARD_POLICY, OrderPolicy
from rowproof.sources.scratch import materialize

FEATURE_PREFIX = "sign_"
CUSTOMER_PATTERN = "CUST[0-9]{8}"
# Log-scale thresholds; the model learns which ones matter.
AMOUNT_THRESHOLDS = (1, 10, 100, 1_000, 3_000, 10_000, 100_000, 1_000_000)
AGE_THRESHOLDS_DAYS = (0, 30, 100, 300, 1_000, 10_000)
PLACEHOLDER_COUNT_THRESHOLD = 10


def extract_defect_features(
    orders: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each order's ``row_num``, ``sent_at`` and one non-null boolean column per defect feature."""
    amount = parse_number(col("amount"))
    age_days = datediff(
        coalesce(to_date("sent_at"), lit(policy.as_of)), parse_date(col("order_date"))
    )
    row_features = {
        **{rule.flag: rule.fails() for rule in policy.row_rules},
        "odd_customer": ~matches(col("customer_id"), CUSTOMER_PATTERN),
        **{
            f"amount_from_{threshold}": amount >= threshold
            for threshold in AMOUNT_THRESHOLDS
        },
        **{
            f"age_from_{threshold}": age_days >= threshold
            for threshold in AGE_THRESHOLDS_DAYS
        },
    }
    is_duplicate = col("row_num") > col("first")
    has_customer_conflict = col("contested")
    duplicate_id_features = {
        "repeats_id": is_duplicate,
        "contested_id": has_customer_conflict,
        "repeats_contested_id": is_duplicate & has_customer_conflict,
        "placeholder_id": col("holders") >= PLACEHOLDER_COUNT_THRESHOLD,
    }
    customer_hash = xxhash64("customer_id")
    id_aggregates = {
        "first": F.min("row_num"),
        "holders": count("*"),
        "contested": F.min(customer_hash) != F.max(customer_hash),
    }
    features_df = orders.select(
        "row_num", "sent_at", "order_id", *_to_feature_columns(row_features)
    )
    valid_id_orders = orders.filter(policy.id_is_well_formed())
    with_id_stats = with_group_aggregates(
        features_df, ["order_id"], "row_num", id_aggregates, members=valid_id_orders
    )
    return with_id_stats.select("*", *_to_feature_columns(duplicate_id_features)).drop(
        "order_id", *id_aggregates
    )


def train(features_df: DataFrame, ground_truth: DataFrame) -> PipelineModel:
    """Fit the classifier, labelling a row as defective if it appears in ``ground_truth``.

    Unless both classes are present, the model gives every row the same score.
    """
    feature_cols = [
        name for name in features_df.columns if name.startswith(FEATURE_PREFIX)
    ]
    defect_labels = ground_truth.select("row_num", lit(1.0).alias("label")).distinct()
    labelled = features_df.join(defect_labels, "row_num", "left").fillna({"label": 0.0})
    examples = materialize(labelled.groupBy(*feature_cols, "label").count())
    if examples.select("label").distinct().count() < 2:
        examples = examples.withColumns(
            {feature: lit(False) for feature in feature_cols}
        )
    pseudocounts = features_df.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    # There are at most about ten thousand feature combinations. Sorting them in a single partition
    # makes the fit exactly reproducible across runs.
    examples = (
        stack([examples, pseudocounts])
        .fillna(False)
        .coalesce(1)
        .sortWithinPartitions(*feature_cols, "label", "count")
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    ).fit(examples)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a ``score`` column with each row's predicted probability of being defective."""
    return model.transform(features_df).select(
        *features_df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _to_feature_columns(conditions: dict[str, Column]) -> list[Column]:
    return [
        coalesce(condition, lit(False)).alias(FEATURE_PREFIX + name)
        for name, condition in conditions.items()
    ]
