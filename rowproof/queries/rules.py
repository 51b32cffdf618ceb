"""Queries that apply row-level validation rules to the incoming batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rowproof.functions.parsing import parse_date, parse_number
from rowproof.functions.ratios import verdict
from rowproof.operators.catalog import read_rules
from rowproof.operators.validation import (
    failed_value,
    by_rule,
    reconcile_record_counts,
    count_failures,
    unpivot_rule_counts,
    validate,
)
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY
from rowproof.plans.line_items import validate_lines
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import (
    read_table,
    read_source_orders,
    validate_source_orders,
)
from rowproof.repairs import realign_shifted_fields
from rowproof.reports import duplicates, what_if
from rowproof.sources.scratch import scratch_folder


def parse_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row's order ID format and parse its date and amount."""
    return read_source_orders(spark, data_dir).select(
        "row_num",
        STANDARD_POLICY.id_is_well_formed().alias("id_ok"),
        parse_date(col("order_date")).alias("parsed_date"),
        parse_number(col("amount")).alias("parsed_amount"),
    )


PARSE_ORDER_FIELDS_SQL = f"SELECT row_num, id_ok, day AS parsed_date, number AS parsed_amount FROM {sql.SOURCE}"


def id_format_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order ID with a flag indicating whether it is well formed."""
    return read_source_orders(spark, data_dir).select(
        "row_num", "order_id", STANDARD_POLICY.id_is_well_formed().alias("id_ok")
    )


ID_FORMAT_COLUMN_SQL = f"SELECT row_num, order_id, id_ok FROM {sql.SOURCE}"


def parsed_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed order date for each row."""
    parsed_date = parse_date(col("order_date")).alias("parsed_date")
    return read_source_orders(spark, data_dir).select(
        "row_num", "order_date", parsed_date
    )


PARSED_DATE_COLUMN_SQL = (
    f"SELECT row_num, order_date, day AS parsed_date FROM {sql.SOURCE}"
)


def parsed_amount_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount for each row."""
    parsed_amount = parse_number(col("amount")).alias("parsed_amount")
    return read_source_orders(spark, data_dir).select(
        "row_num", "amount", parsed_amount
    )


PARSED_AMOUNT_COLUMN_SQL = (
    f"SELECT row_num, amount, number AS parsed_amount FROM {sql.SOURCE}"
)


def apply_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one failure flag per standard rule for each row, plus an ``any_failed`` flag."""
    validation = validate_source_orders(spark, data_dir)
    return validation.flagged.select(
        "row_num", *validation.flags, validation.any_failed.alias("any_failed")
    )


APPLY_RULE_SUITE_SQL = f"""
SELECT row_num, 'R01' IN failed AS r01_null_order_date, 'R02' IN failed AS r02_null_customer_id,
    'R03' IN failed AS r03_null_amount, 'R04' IN failed AS r04_invalid_order_id,
    'R05' IN failed AS r05_duplicate_order_id, 'R06' IN failed AS r06_invalid_date,
    'R07' IN failed AS r07_future_date, 'R08' IN failed AS r08_negative_amount,
    'R09' IN failed AS r09_amount_not_numeric, 'R10' IN failed AS r10_invalid_status, len(failed) > 0 AS any_failed
FROM {sql.SOURCE}"""


def failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure log, with one row per source row and failed rule."""
    return validate_source_orders(spark, data_dir).failure_log(*ORDER_FIELDS)


FAILED_RECORDS_SQL = (
    f"SELECT row_num, rule_id, rule_name, dimension, {sql.FIELDS} FROM {sql.SOURCE_LOG}"
)


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass every rule, unchanged except that ``row_num`` is dropped."""
    return validate_source_orders(spark, data_dir).valid_rows().drop("row_num")


VALID_RECORDS_SQL = (
    f"SELECT {sql.FIELDS}, feed, sent_at FROM {sql.SOURCE} WHERE len(failed) = 0"
)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that fail each rule."""
    return unpivot_rule_counts(
        count_failures(read_source_orders(spark, data_dir), STANDARD_POLICY.rules),
        STANDARD_POLICY.rules,
    )


VALIDATION_SUMMARY_SQL = f"""
SELECT rules.*, count(row_num) AS failed_count
FROM {sql.RULES} LEFT JOIN {sql.SOURCE_LOG} USING (rule_id) GROUP BY ALL"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's total, valid and failed record counts and its data quality percentage."""
    return validate_source_orders(spark, data_dir).metrics()


RUN_METRICS_SQL = f"SELECT {sql.RECORD_COUNTS}, {sql.QUALITY_PCT} FROM {sql.SOURCE}"


def row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input row count with the valid rows plus the distinct rows in the failure log."""
    orders = read_source_orders(spark, data_dir)
    validation = STANDARD_POLICY.validate(orders)
    counts = reconcile_record_counts(
        orders, validation.valid_rows(), validation.failure_log()
    )
    return counts.withColumn(
        "result", verdict(expr("total_records = valid_records + failed_records"))
    )


ROW_CONSERVATION_SQL = f"SELECT {sql.RECORD_COUNTS}, 'PASS' AS result FROM {sql.SOURCE}"


def _get_failed_rows(spark: SparkSession, data_dir: str, rule_id: str) -> DataFrame:
    rule = next(rule for rule in STANDARD_POLICY.row_rules if rule.rule_id == rule_id)
    return (
        read_source_orders(spark, data_dir)
        .filter(rule.fails())
        .select("row_num", *ORDER_FIELDS)
    )


def _failed_rows_sql(rule_id: str) -> str:
    return f"SELECT row_num, {sql.FIELDS} FROM {sql.SOURCE} WHERE '{rule_id}' IN failed"


def null_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a null order date."""
    return _get_failed_rows(spark, data_dir, "R01")


def null_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a null customer ID."""
    return _get_failed_rows(spark, data_dir, "R02")


def null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a null amount."""
    return _get_failed_rows(spark, data_dir, "R03")


def invalid_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose ID is non-null but malformed."""
    return _get_failed_rows(spark, data_dir, "R04")


def invalid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose date is non-null but cannot be parsed."""
    return _get_failed_rows(spark, data_dir, "R06")


def future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders dated after the as-of date."""
    return _get_failed_rows(spark, data_dir, "R07")


def negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is zero or negative."""
    return _get_failed_rows(spark, data_dir, "R08")


def amount_not_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is non-null but cannot be parsed."""
    return _get_failed_rows(spark, data_dir, "R09")


def invalid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is null or not an allowed value."""
    return _get_failed_rows(spark, data_dir, "R10")


NULL_ORDER_DATE_SQL = _failed_rows_sql("R01")
NULL_CUSTOMER_ID_SQL = _failed_rows_sql("R02")
NULL_AMOUNT_SQL = _failed_rows_sql("R03")
INVALID_ORDER_ID_SQL = _failed_rows_sql("R04")
INVALID_DATE_SQL = _failed_rows_sql("R06")
FUTURE_DATE_SQL = _failed_rows_sql("R07")
NEGATIVE_AMOUNT_SQL = _failed_rows_sql("R08")
AMOUNT_NOT_NUMERIC_SQL = _failed_rows_sql("R09")
INVALID_STATUS_SQL = _failed_rows_sql("R10")


def duplicate_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that repeat an order ID, with the first occurrence's row number and an exact-duplicate flag."""
    return duplicates.find_duplicate_ids(read_source_orders(spark, data_dir))


DUPLICATE_ORDER_ID_SQL = f"""
SELECT row_num, order_id, first(row_num) OVER holders AS first_row_num,
    count(*) OVER (PARTITION BY order_id) AS occurrences,
    [customer_id, order_date, amount, status]
        IS NOT DISTINCT FROM first([customer_id, order_date, amount, status]) OVER holders AS same_as_first
FROM orders_source WHERE {sql.ID_OK}
WINDOW holders AS (PARTITION BY order_id ORDER BY row_num)
QUALIFY row_num > first_row_num"""


def near_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid orders that appear to duplicate an earlier order under a different ID."""
    return duplicates.find_near_duplicates(
        validate_source_orders(spark, data_dir).valid_rows()
    )


NEAR_DUPLICATE_ORDERS_SQL = f"""
WITH valid AS (SELECT * FROM {sql.SOURCE} WHERE len(failed) = 0)
SELECT later.row_num, later.order_id, customer_id, min(earlier.row_num) AS first_match_row_num,
    count(*) AS earlier_matches
FROM valid later JOIN valid earlier USING (customer_id, number)
WHERE earlier.row_num < later.row_num AND abs(earlier.day - later.day) <= 3
GROUP BY ALL"""


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate records that are transitively linked by matching IDs or matching contents."""
    return duplicates.cluster_linked_records(read_source_orders(spark, data_dir))


DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT row_num AS a, min(row_num) OVER (PARTITION BY order_id) AS b FROM orders_source WHERE {sql.ID_OK}
    UNION
    SELECT row_num, min(row_num) OVER (PARTITION BY customer_id, day, number) FROM {sql.SOURCE}
    WHERE customer_id IS NOT NULL AND day IS NOT NULL AND number IS NOT NULL),
edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached AS (
    SELECT a AS row_num, a AS origin FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = row_num AND b > origin)
SELECT row_num, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY row_num"""


def configured_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all rules in ``rule_catalog`` and return each failure with the value that caused it."""
    orders = read_source_orders(spark, data_dir)
    rules = read_rules(read_table(spark, data_dir, "rule_catalog"), orders)
    failure_log = validate(orders, rules).failure_log(
        by_rule(rules, lambda rule: lit(rule.suite)).alias("suite"),
        by_rule(rules, lambda rule: lit(rule.field)).alias("field_name"),
        failed_value(rules),
    )
    return failure_log.drop("rule_name", "dimension")


CONFIGURED_RULE_SUITE_SQL = f"""
SELECT row_num, rule_id, suite, field_name, bad_value
FROM orders_source UNPIVOT INCLUDE NULLS (bad_value FOR field_name IN ({sql.FIELDS}, feed))
JOIN rule_catalog USING (field_name)
QUALIFY CASE rule_kind
    WHEN 'not_null' THEN bad_value IS NULL
    WHEN 'pattern' THEN NOT regexp_full_match(bad_value, argument)
    WHEN 'unique' THEN regexp_full_match(bad_value, argument)
        AND row_num > min(row_num) OVER (PARTITION BY rule_id, bad_value)
    WHEN 'valid_date' THEN bad_value IS NOT NULL AND {sql.parse_date_sql("bad_value")} IS NULL
    WHEN 'numeric' THEN bad_value IS NOT NULL AND {sql.parse_number_sql("bad_value")} IS NULL
    WHEN 'not_after' THEN {sql.parse_date_sql("bad_value")} > {sql.parse_date_sql("argument")}
    WHEN 'not_before' THEN {sql.parse_date_sql("bad_value")} < {sql.parse_date_sql("argument")}
    WHEN 'above' THEN {sql.parse_number_sql("bad_value")} <= {sql.parse_number_sql("argument")}
    WHEN 'at_most' THEN {sql.parse_number_sql("bad_value")} > {sql.parse_number_sql("argument")}
    WHEN 'one_of' THEN bad_value IS NULL OR NOT list_contains(allowed_values, bad_value)
END"""


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many additional rows each trial rule in the catalog would reject beyond the standard suite."""
    orders = read_source_orders(spark, data_dir)
    return what_if.evaluate_trial_rules(
        orders, read_rules(read_table(spark, data_dir, "rule_catalog"), orders)
    )


RULE_CHANGE_IMPACT_SQL = f"""
WITH log AS (
    SELECT *, count(*) FILTER (suite = 'standard') OVER (PARTITION BY row_num) AS standard,
        count(*) FILTER (suite = 'trial') OVER (PARTITION BY row_num) AS trial
    FROM ({CONFIGURED_RULE_SUITE_SQL}))
SELECT rule_id, rule_name, count(row_num) AS failed_count, count(*) FILTER (standard = 0) AS newly_failed,
    count(*) FILTER (standard = 0 AND trial = 1) AS only_this_rule,
    100 - 100 * ((SELECT count(DISTINCT row_num) FROM log WHERE standard > 0) + newly_failed)
        / (SELECT nullif(count(*), 0) FROM orders_source) AS quality_pct_after
FROM rule_catalog LEFT JOIN log USING (rule_id) WHERE rule_catalog.suite = 'trial' GROUP BY rule_id, rule_name"""


def repair_and_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows affected by safe formatting repairs, with the rules they fail before and after."""
    return what_if.evaluate_repairs(read_source_orders(spark, data_dir))


REPAIR_AND_REVALIDATE_SQL = rf"""
WITH stripped AS (
    SELECT row_num, nullif(trim(COLUMNS('order_id|customer_id|order_date|amount|status'), E' \t\r\n' || chr(160)), '')
        AS "\0"
    FROM orders_source),
repaired AS (
    SELECT row_num, translate(order_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS order_id,
        customer_id,
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d\d\d\d'
            THEN array_to_string(list_reverse(split(order_date, '/')), '-')
            WHEN order_date SIMILAR TO '\d\d\d\d/\d\d/\d\d' THEN replace(order_date, '/', '-')
            ELSE order_date END AS order_date,
        if(amount SIMILAR TO '\d+,\d\d?', replace(amount, ',', '.'), amount) AS amount,
        if(status SIMILAR TO '[A-Za-z]+' AND upper(status[1]) || lower(status[2:]) IN {sql.STATUSES},
            upper(status[1]) || lower(status[2:]), status) AS status
    FROM stripped),
earlier AS (SELECT row_num, [{sql.FIELDS}] AS received, {sql.FAILED_RULES} AS rules_before FROM {sql.SOURCE})
SELECT row_num, {sql.FIELDS}, rules_before, {sql.FAILED_RULES} AS rules_after
FROM {sql.validated_table_sql("repaired")} JOIN earlier USING (row_num)
WHERE received IS DISTINCT FROM [{sql.FIELDS}] OR rules_before <> {sql.FAILED_RULES}"""


def slipped_field_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose values are shifted by one column and return them realigned."""
    return realign_shifted_fields(read_source_orders(spark, data_dir))


SLIPPED_FIELD_RECORDS_SQL = f"""
WITH moved(row_num, slipped, {sql.FIELDS}) AS (
    SELECT row_num, 'LEFT', NULL, order_id, customer_id, order_date, amount FROM orders_source
    UNION ALL SELECT row_num, 'RIGHT', customer_id, order_date, amount, status, NULL FROM orders_source)
SELECT row_num, slipped, {sql.FIELDS} FROM {sql.validated_table_sql("moved")}
WHERE day IS NOT NULL AND number IS NOT NULL AND (id_ok OR status IN {sql.STATUSES})"""


def lineitem_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures for each of the eight line item rules."""
    line_items = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders")
    validation = validate_lines(line_items, orders, scratch_folder(spark, "lines"))
    summary = unpivot_rule_counts(
        validation.counts(), validation.rules, "total_records"
    )
    return summary.select(
        "rule_id", "failed_count", col("total_records").alias("total_rows")
    )


LINEITEM_RULE_SUITE_SQL = """
SELECT rule_id, failed_count, total_rows FROM (
    SELECT count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM lineitem WHERE COLUMNS(*) IS NOT NULL) AS L01,
        count(l_linenumber) - count(DISTINCT (l_orderkey, l_linenumber)) FILTER (l_linenumber IS NOT NULL) AS L02,
        count(*) FILTER (isnan(l_quantity) OR l_quantity <= 0) AS L03,
        count(*) FILTER (isnan(l_discount) OR l_discount < 0 OR l_discount > 1) AS L04,
        count(*) FILTER (l_returnflag IS NULL OR l_returnflag NOT IN ('A', 'N', 'R')) AS L05,
        count(*) FILTER (l_shipdate::DATE > DATE '2001-09-01') AS L06,
        count(*) FILTER (o_orderkey IS NULL) AS L07,
        count(*) FILTER (l_shipdate < o_orderdate) AS L08
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
) UNPIVOT (failed_count FOR rule_id IN (L01, L02, L03, L04, L05, L06, L07, L08))"""
