"""Queries that report data quality for the source batch and past runs."""

from pyspark.sql import DataFrame, SparkSession

from rowproof.orders import ORDER_FIELDS
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import (
    read_table,
    read_source_orders,
    validate_source_orders,
)
from rowproof.reports import causes, dashboard, profiles


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: record counts, quality percentage, duplicates and missing values."""
    return dashboard.scorecard(validate_source_orders(spark, data_dir))


QUALITY_SCORECARD_SQL = f"SELECT {sql.SCORECARD} FROM {sql.SOURCE}"


def failed_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the failed rules by failure count, with each rule's share of all violations."""
    return dashboard.failed_rules(validate_source_orders(spark, data_dir))


FAILED_RULES_REPORT_SQL = f"""
SELECT rule_id, rule_name, dimension, (row_number() OVER worst_first)::INT AS place, count(*) AS failed_count,
    count(*) FILTER (len(failed) = 1) AS sole_cause_rows, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER worst_first / sum(count(*)) OVER () AS cumulative_share
FROM {sql.SOURCE_LOG} GROUP BY rule_id, rule_name, dimension
WINDOW worst_first AS (ORDER BY count(*) DESC, rule_id)"""


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run with its rolling seven-day quality percentage, weighted by record count."""
    return dashboard.compute_quality_trend(read_table(spark, data_dir, "load_runs"))


QUALITY_TREND_SQL = """
SELECT *, rank() OVER (ORDER BY run_timestamp) AS run_rank, count(*) OVER week AS week_runs,
    100 * sum(valid_records) OVER week / nullif(sum(total_records) OVER week, 0) AS week_quality_pct
FROM load_runs
WINDOW week AS (ORDER BY epoch_us(run_timestamp) RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW)"""


def quality_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's score and order amount at risk for each quality dimension."""
    return dashboard.summarize_by_dimension(validate_source_orders(spark, data_dir))


QUALITY_BY_DIMENSION_SQL = f"""
SELECT dimension, coalesce(sum(entries), 0)::BIGINT AS violations, count(row_num) AS failed_rows,
    100 * (1 - failed_rows / (SELECT nullif(count(*), 0) FROM orders_source)) AS score_pct,
    coalesce(sum(number) FILTER (number > 0), 0) AS amount_at_risk
FROM (SELECT DISTINCT dimension FROM {sql.RULES})
LEFT JOIN (SELECT dimension, row_num, number, count(*) AS entries FROM {sql.SOURCE_LOG} GROUP BY ALL) USING (dimension)
GROUP BY dimension"""


def quality_by_feed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality by source feed and month, with subtotals."""
    return dashboard.summarize_by_feed_and_month(
        validate_source_orders(spark, data_dir)
    )


QUALITY_BY_FEED_MONTH_SQL = f"""
SELECT ['feed_month', 'feed', 'month', 'all'][grouping(feed, sent_month) + 1] AS grain, feed, sent_month,
    {sql.RECORD_COUNTS}, count(DISTINCT customer_id) FILTER (len(failed) > 0) AS affected_customers,
    100 * valid_records / total_records AS quality_pct
FROM (SELECT *, date_trunc('month', sent_at)::DATE AS sent_month FROM {sql.SOURCE})
GROUP BY CUBE (feed, sent_month) HAVING count(*) > 0"""


def late_arrivals_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of out-of-order records and the maximum lateness for each feed."""
    return dashboard.summarize_late_arrivals(read_source_orders(spark, data_dir))


LATE_ARRIVALS_BY_FEED_SQL = """
SELECT feed, count(*) AS timed_records, count(*) FILTER (late > 0) AS late_records,
    count(*) FILTER (late >= 24) AS day_late_records, max(late) AS max_hours_late, max(behind) AS watermark_hours
FROM (
    SELECT feed, (epoch_us(max(sent_at) OVER (ORDER BY row_num)) - epoch_us(sent_at)) / 3600e6 AS behind,
        (epoch_us(max(sent_at) OVER (PARTITION BY feed ORDER BY row_num)) - epoch_us(sent_at)) / 3600e6 AS late
    FROM orders_source WHERE sent_at IS NOT NULL)
GROUP BY feed"""


def worst_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by rejected orders, with each customer's most frequently failed rule."""
    return dashboard.get_top_failing_customers(validate_source_orders(spark, data_dir))


WORST_CUSTOMERS_SQL = f"""
SELECT customer_id, (row_number() OVER (ORDER BY failed_records DESC, customer_id))::INT AS place, total_records,
    failed_records, failed_records / total_records AS failure_rate, rule_id AS top_rule_id
FROM (SELECT customer_id, {sql.RECORD_COUNTS} FROM {sql.SOURCE} GROUP BY ALL)
JOIN (
    SELECT customer_id, rule_id FROM {sql.SOURCE_LOG} GROUP BY customer_id, rule_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, rule_id) = 1
) USING (customer_id)
QUALIFY place <= 100"""


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of rules that fail on the same rows."""
    return causes.compute_rule_cooccurrence(validate_source_orders(spark, data_dir))


RULE_COOCCURRENCE_SQL = f"""
WITH log AS (SELECT row_num, rule_id, count(*) OVER (PARTITION BY rule_id) AS failures FROM {sql.SOURCE_LOG})
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS both_failed, a.failures AS a_failed,
    b.failures AS b_failed, count(*) * (SELECT count(*) FROM orders_source) / (a.failures * b.failures) AS lift
FROM log a JOIN log b ON a.row_num = b.row_num AND a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.failures, b.failures"""


def top_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent failed values for each rule."""
    return causes.get_top_failed_values(validate_source_orders(spark, data_dir))


TOP_BAD_VALUES_SQL = f"""
SELECT rule_id, (row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, bad_value NULLS FIRST))::INT AS place,
    bad_value, count(*) AS violations, min(row_num) AS first_row_num
FROM (
    SELECT *, CASE WHEN rule_id <= 'R05' THEN order_id WHEN rule_id <= 'R07' THEN order_date
        WHEN rule_id <= 'R09' THEN amount ELSE status END AS bad_value
    FROM {sql.SOURCE_LOG} WHERE rule_id >= 'R04')
GROUP BY rule_id, bad_value QUALIFY place <= 10"""


def failure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 failed rows per rule."""
    return causes.sample_failed_rows(
        validate_source_orders(spark, data_dir), ORDER_FIELDS
    )


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feeds and weeks where a rule's failure rate is much higher than in the rest of the batch."""
    return causes.find_failure_hotspots(validate_source_orders(spark, data_dir))


FAILURE_HOTSPOTS_SQL = f"""
WITH cells AS (
    SELECT feed, date_trunc('week', sent_at)::DATE AS week_start, rule_id, count(*) AS cell_rows,
        count(*) FILTER (rule_id IN failed) AS cell_failed
    FROM {sql.SOURCE}, {sql.RULES} GROUP BY ALL),
compared AS (
    SELECT *, sum(cell_rows) OVER (PARTITION BY rule_id) - cell_rows AS rest_rows,
        sum(cell_failed) OVER (PARTITION BY rule_id) - cell_failed AS rest_failed
    FROM cells)
SELECT * EXCLUDE (rest_rows, rest_failed), cell_failed / cell_rows AS cell_rate, rest_failed / rest_rows AS rest_rate
FROM compared
WHERE week_start IS NOT NULL AND cell_failed >= 5 AND rest_rows > 0
    AND cell_failed * rest_rows >= 5 * rest_failed * cell_rows"""


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of five or more consecutive failed records."""
    return causes.find_failure_bursts(validate_source_orders(spark, data_dir))


FAILURE_BURSTS_SQL = f"""
WITH log AS (
    SELECT row_num, burst, unnest(failed) AS rule_id
    FROM (SELECT *, count(*) FILTER (len(failed) = 0) OVER (ORDER BY row_num) AS burst FROM {sql.SOURCE}))
SELECT min(row_num) AS first_row_num, max(row_num) AS last_row_num, count(DISTINCT row_num) AS row_count,
    count(*) AS violations, first(rule_id ORDER BY failures DESC, rule_id) AS top_rule_id
FROM (SELECT *, count(*) OVER (PARTITION BY burst, rule_id) AS failures FROM log)
GROUP BY burst HAVING row_count >= 5"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, lengths and most frequent value."""
    return profiles.profile_columns(
        read_source_orders(spark, data_dir), [*ORDER_FIELDS, "feed"]
    )


COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{field}' AS field_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (text SIMILAR TO ' *') AS blank_count, count(DISTINCT text) AS distinct_count,
    min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
    first(text ORDER BY copies DESC, text) AS top_value, coalesce(max(copies), 0) AS top_count
FROM (SELECT {field} AS text, count({field}) OVER (PARTITION BY {field}) AS copies FROM orders_source)"""
    for field in (*ORDER_FIELDS, "feed")
)


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character patterns in each order field, with their relative frequencies."""
    return profiles.profile_value_patterns(
        read_source_orders(spark, data_dir), ORDER_FIELDS
    )


VALUE_PATTERN_PROFILE_SQL = f"""
SELECT field_name,
    if(length(text) > 40, 'LONG',
        regexp_replace(regexp_replace(regexp_replace(text, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g'))
        AS shape,
    count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share,
    min(row_num) AS first_row_num
FROM orders_source UNPIVOT (text FOR field_name IN ({sql.FIELDS})) GROUP BY field_name, shape"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order number sequence."""
    return profiles.find_order_number_gaps(read_source_orders(spark, data_dir))


ORDER_ID_GAPS_SQL = f"""
SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end, gap_end - number AS missing_count
FROM (SELECT DISTINCT order_id[4:]::BIGINT AS number FROM orders_source WHERE {sql.ID_OK})
QUALIFY missing_count > 0"""
