"""Queries that inject defects and score the rules against the batch's known injected defects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowproof.faults import injection, scoring
from rowproof.operators.validation import validate
from rowproof.orders import STANDARD_POLICY
from rowproof.plans import seeding
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import (
    read_table,
    read_source_orders,
    validate_source_orders,
)
from rowproof.sources.scratch import scratch_folder


def _read_answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "planted_defects")


def _pairs_without_uniqueness_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the answer key with row rule failures. Row-level comparisons ignore uniqueness, so skip that rule's join."""
    log_df = validate(
        read_source_orders(spark, data_dir), STANDARD_POLICY.row_rules
    ).failure_log()
    return scoring.join_answer_key_with_log(_read_answer_key(spark, data_dir), log_df)


def _compute_score(spark: SparkSession, data_dir: str) -> scoring.Score:
    pairs_df = scoring.join_answer_key_with_log(
        _read_answer_key(spark, data_dir),
        validate_source_orders(spark, data_dir).failure_log(),
    )
    return scoring.Score.of(pairs_df, STANDARD_POLICY.rules)


def missed_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false negatives: injected defects that the rules did not detect."""
    return scoring.find_false_negatives(
        _pairs_without_uniqueness_rule(spark, data_dir), STANDARD_POLICY.rules
    )


MISSED_DEFECTS_SQL = f"""
SELECT row_num, defect_type FROM planted_defects WHERE defect_type <> 'DUPLICATE_ORDER_ID'
EXCEPT SELECT row_num, rule_name FROM {sql.SOURCE_LOG}"""


def false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false positives: rule failures that are not in the answer key."""
    return scoring.find_false_positives(
        _pairs_without_uniqueness_rule(spark, data_dir), STANDARD_POLICY.rules
    )


FALSE_ALARMS_SQL = f"""
SELECT row_num, rule_name FROM {sql.SOURCE_LOG} WHERE rule_id <> 'R05'
EXCEPT SELECT row_num, defect_type FROM planted_defects"""


def rule_counts_vs_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rule's failure count matches the answer key."""
    return _compute_score(spark, data_dir).by_rule().drop("missed", "false_alarms")


RULE_COUNTS_VS_KEY_SQL = f"SELECT *, if(expected = found, 'PASS', 'FAIL') AS result FROM {sql.COUNTS_VS_ANSWER_KEY}"


def answer_key_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's precision and recall against the answer key, with the overall result."""
    return _compute_score(spark, data_dir).precision_and_recall()


ANSWER_KEY_VERDICT_SQL = f"""
WITH pairs AS (
    FROM (SELECT DISTINCT *, true AS listed FROM planted_defects)
    FULL JOIN (SELECT row_num, rule_name AS defect_type, true AS caught FROM {sql.SOURCE_LOG})
        USING (row_num, defect_type)
    UNION ALL BY NAME SELECT rule_name AS defect_type FROM {sql.RULES}),
tally AS (
    SELECT defect_type, count(*) FILTER (listed AND caught) AS hits, count(listed) - hits AS missed,
        count(caught) - hits AS false_alarms
    FROM pairs WHERE defect_type <> 'DUPLICATE_ORDER_ID' GROUP BY defect_type)
SELECT *, hits / nullif(hits + false_alarms, 0) AS precision_rate, hits / nullif(hits + missed, 0) AS recall_rate,
    (sum(missed) OVER ())::BIGINT AS total_missed, (sum(false_alarms) OVER ())::BIGINT AS total_false_alarms,
    (SELECT bool_and(expected = found) FROM {sql.COUNTS_VS_ANSWER_KEY}) AS all_rules_match
FROM tally"""


def defect_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate injected defect types against the rules that failed on the same rows."""
    return scoring.confusion_matrix(
        validate_source_orders(spark, data_dir), _read_answer_key(spark, data_dir)
    )


DEFECT_CONFUSION_MATRIX_SQL = f"""
SELECT defect_type, rule_name, count(*) AS row_count
FROM orders_source LEFT JOIN (SELECT DISTINCT * FROM planted_defects) USING (row_num)
LEFT JOIN {sql.SOURCE_LOG} USING (row_num) GROUP BY ALL"""


def duplicate_key_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each injected duplicate id, counting it as detected if either row of the pair is flagged."""
    return scoring.classify_duplicate_outcomes(
        read_source_orders(spark, data_dir), _read_answer_key(spark, data_dir)
    )


DUPLICATE_KEY_SCORING_SQL = f"""
SELECT row_num,
    CASE WHEN holder > 1 THEN 'FLAGGED' WHEN next IS NULL THEN 'MISSED' ELSE 'PARTNER_FLAGGED' END AS outcome,
    if(holder > 1, row_num, next) AS flagged_row_num
FROM (SELECT DISTINCT row_num FROM planted_defects WHERE defect_type = 'DUPLICATE_ORDER_ID')
LEFT JOIN (
    SELECT row_num, holder, lead(row_num) OVER (PARTITION BY order_id ORDER BY row_num) AS next
    FROM {sql.SOURCE} WHERE id_ok
) USING (row_num)"""


def seed_test_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a corrupted test batch the size of the source, and write it with its valid original and answer key."""
    return seeding.seed_dataset(
        spark,
        read_source_orders(spark, data_dir).count(),
        scratch_folder(spark, "seeded"),
    )


def assign_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the batch with its randomly assigned defect type, if any."""
    row_nums_df = read_source_orders(spark, data_dir).select("row_num")
    return row_nums_df.join(
        injection.select_defect_rows(row_nums_df), "row_num", "left"
    )


def defect_answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer key for a corrupted copy of the batch: only the sampled rows, with their defect types."""
    return injection.select_defect_rows(read_source_orders(spark, data_dir))


def inject_value_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's valid orders, with one of nine single-field defects injected into each sampled row."""
    baseline_df = seeding.get_baseline_orders(read_source_orders(spark, data_dir))
    return injection.inject_defects(baseline_df, injection.VALUE_QUOTAS).drop(
        "donor_row_num"
    )


def inject_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the batch's valid orders, before and after each sampled row is given a donor row's id."""
    baseline_df = seeding.get_baseline_orders(
        read_source_orders(spark, data_dir)
    ).withColumn("original_order_id", col("order_id"))
    corrupted_df = injection.inject_defects(baseline_df, injection.DUPLICATE_QUOTA)
    return corrupted_df.select(
        "row_num", "original_order_id", "order_id", "donor_row_num"
    )


def rule_suite_self_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject all ten defect types into the batch's valid orders, and report detection results per rule."""
    return seeding.run_self_test(
        read_source_orders(spark, data_dir), scratch_folder(spark, "self-test")
    )


RULE_SUITE_SELF_TEST_SQL = f"""
SELECT rule_id, rule_name, base_rows,
    base_rows * [10, 10, 10, 20, 20, 25, 15, 25, 10, 15][rule_id[2:]::INT] // 2000 AS planted,
    planted AS found, planted AS escaped_without_rule,
    if(rule_id = 'R05', NULL, 0)::BIGINT AS missed, missed AS false_alarms
FROM {sql.RULES}, (SELECT count(order_id) AS base_rows FROM {sql.SOURCE} WHERE len(failed) = 0)"""
