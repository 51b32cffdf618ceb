"""Queries that compute estimates from sketches and samples, or fit models to the data."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date

from rowproof.models import anomalies, defects, estimates, suggestions
from rowproof.models.clipping import compute_clipped_limits
from rowproof.models.matching import match_records
from rowproof.models.volume import VolumeModel, detect_volume_anomalies
from rowproof.operators.bloom import BloomFilter
from rowproof.orders import STANDARD_POLICY
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import (
    order_snapshots,
    read_table,
    read_source_orders,
    validate_source_orders,
)
from rowproof.sources.scratch import materialize, scratch_folder, store

DEFECTS_HELD_OUT_FROM = date(2026, 7, 1)
VOLUME_TRAINING_DAYS = (date(2026, 1, 1), date(2026, 7, 31))
VOLUME_FORECAST_DAYS = (date(2026, 8, 1), date(2026, 9, 1))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per snapshot and trailing week from persisted sketches."""
    sketches_df = store(
        estimates.build_key_sketches(order_snapshots(spark, data_dir)),
        scratch_folder(spark, "sketches"),
    )
    return estimates.estimate_distinct_keys(sketches_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate amount percentiles per feed."""
    return estimates.estimate_amount_quantiles(read_source_orders(spark, data_dir))


def sampled_quality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's failure rate from a 10% random sample of the batch."""
    return estimates.estimate_failure_rates(
        read_source_orders(spark, data_dir), STANDARD_POLICY.rules
    )


def approx_loaded_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a persisted Bloom filter to flag order IDs in the batch that may already be loaded."""
    bloom_dir = scratch_folder(spark, "loaded-ids")
    BloomFilter.of(read_table(spark, data_dir, "loaded_clean"), "order_id").save(
        bloom_dir
    )
    ids_df = (
        read_source_orders(spark, data_dir)
        .filter(STANDARD_POLICY.id_is_well_formed())
        .select("row_num", "order_id")
    )
    return BloomFilter.load(spark, bloom_dir).screen(ids_df, "order_id", "maybe_loaded")


def amount_limits_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible amount limits per feed by iteratively removing outliers until none remain."""
    return compute_clipped_limits(read_source_orders(spark, data_dir))


def learned_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer validation rules from clean orders and count the rows each would reject in the new batch."""
    suggested_rules = suggestions.suggest_rules(
        read_table(spark, data_dir, "loaded_clean")
    )
    return suggestions.evaluate_suggestions(
        suggested_rules, read_source_orders(spark, data_dir)
    )


LEARNED_RULE_SUGGESTIONS_SQL = f"""
WITH accepted AS (
    SELECT *, count(text) OVER (PARTITION BY field_name) AS present
    FROM (SELECT * REPLACE (amount::VARCHAR AS amount) FROM loaded_clean)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN ({sql.FIELDS}))),
texts AS (FROM accepted WHERE field_name <> 'amount' AND text IS NOT NULL),
common AS (SELECT field_name, present, text, count(*) AS size FROM texts GROUP BY ALL HAVING 100 * size >= present),
suggested AS (
    SELECT field_name, 'not_null' AS rule_kind, NULL AS argument, [] AS listed FROM accepted
    GROUP BY field_name HAVING 100 * count(text) >= 99 * count(*)
    UNION ALL SELECT field_name, 'length', length(text)::VARCHAR, [] FROM texts
    GROUP BY field_name, present, length(text) HAVING 100 * count(*) >= 99 * present
    UNION ALL SELECT field_name, 'one_of', string_agg(text, ',' ORDER BY text), list(text) FROM common
    GROUP BY field_name, present HAVING count(*) <= 10 AND 100 * sum(size) >= 99 * present
    UNION ALL SELECT 'amount', 'at_most',
        ceil(list(amount ORDER BY amount)[(99 * count(*) + 99) // 100])::HUGEINT::VARCHAR, []
    FROM loaded_clean WHERE isfinite(amount) HAVING count(*) > 0)
SELECT field_name, rule_kind, argument, count(row_num) FILTER (CASE rule_kind
    WHEN 'not_null' THEN text IS NULL WHEN 'length' THEN length(text)::VARCHAR <> argument
    WHEN 'one_of' THEN NOT list_contains(listed, text)
    ELSE {sql.parse_number_sql("text")} > argument::DOUBLE END) AS failed_count
FROM suggested
LEFT JOIN (FROM orders_source UNPIVOT INCLUDE NULLS (text FOR field_name IN ({sql.FIELDS}))) USING (field_name)
GROUP BY ALL"""


def learned_defect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's defect probability with a persisted model trained on rows sent before July."""
    features_df = materialize(
        defects.extract_defect_features(read_source_orders(spark, data_dir))
    )
    is_holdout = coalesce(to_date("sent_at") >= DEFECTS_HELD_OUT_FROM, lit(True))
    model_path = f"{scratch_folder(spark, 'defects')}/model"
    defects.train(
        features_df.filter(~is_holdout), read_table(spark, data_dir, "planted_defects")
    ).save(model_path)
    return defects.score(PipelineModel.load(model_path), features_df).select(
        "row_num", is_holdout.alias("held_out"), "score"
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid row in the batch, using previously loaded clean orders as the baseline."""
    model = anomalies.fit_histograms(read_table(spark, data_dir, "loaded_clean"))
    scored_df = anomalies.score_anomalies(
        model, validate_source_orders(spark, data_dir).valid_rows()
    )
    return scored_df.select("row_num", "anomaly_score")


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily record counts from August onward, with anomaly alerts."""
    orders_df = read_source_orders(spark, data_dir)
    return detect_volume_anomalies(
        VolumeModel.learn(orders_df, *VOLUME_TRAINING_DAYS),
        orders_df,
        *VOLUME_FORECAST_DAYS,
    )


def learned_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate orders using unsupervised record linkage that tolerates typos and missing values."""
    return match_records(read_source_orders(spark, data_dir))
