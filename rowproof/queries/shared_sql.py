"""SQL fragments shared by the DuckDB reference queries.

The rules are reimplemented here rather than imported, so that a bug in the library shows up as a result mismatch.
"""

FIELDS = "order_id, customer_id, order_date, amount, status"
STATUSES = "('Pending', 'Shipped', 'Delivered', 'Cancelled')"
ID_OK = "coalesce(regexp_full_match(order_id, 'ORD[0-9]{9}'), false)"

RULES = """(VALUES
    ('R01', 'NULL_ORDER_DATE', 'Completeness'), ('R02', 'NULL_CUSTOMER_ID', 'Completeness'),
    ('R03', 'NULL_AMOUNT', 'Completeness'), ('R04', 'INVALID_ORDER_ID', 'Validity'),
    ('R05', 'DUPLICATE_ORDER_ID', 'Uniqueness'), ('R06', 'INVALID_DATE', 'Validity'),
    ('R07', 'FUTURE_DATE', 'Validity'), ('R08', 'NEGATIVE_AMOUNT', 'Accuracy'),
    ('R09', 'AMOUNT_NOT_NUMERIC', 'Consistency'), ('R10', 'INVALID_STATUS', 'Validity')
) rules(rule_id, rule_name, dimension)"""


def parse_date_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {column} >= '0001'
        THEN try_strptime({column}, '%Y-%m-%d')::DATE END"""


def parse_number_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def validated_table_sql(table: str, batch_key: str = "NULL") -> str:
    """Build a subquery that adds the parsed ``day`` and ``number`` columns and the list of ``failed`` rule IDs."""
    return f"""(
    SELECT *, [id FOR id IN [
        if(order_date IS NULL, 'R01', NULL), if(customer_id IS NULL, 'R02', NULL), if(amount IS NULL, 'R03', NULL),
        if(order_id IS NOT NULL AND NOT id_ok, 'R04', NULL), if(id_ok AND holder > 1, 'R05', NULL),
        if(order_date IS NOT NULL AND day IS NULL, 'R06', NULL), if(day > DATE '2026-09-01', 'R07', NULL),
        if(number <= 0, 'R08', NULL), if(amount IS NOT NULL AND number IS NULL, 'R09', NULL),
        if(status IS NULL OR status NOT IN {STATUSES}, 'R10', NULL)
    ] IF id IS NOT NULL] AS failed
    FROM (
        SELECT *, {ID_OK} AS id_ok, {parse_date_sql("order_date")} AS day, {parse_number_sql("amount")} AS number,
            row_number() OVER (PARTITION BY {batch_key}, order_id ORDER BY row_num) AS holder
        FROM {table}))"""


SOURCE = validated_table_sql("orders_source")
SNAPSHOTS = validated_table_sql("order_snapshots", "snapshot_date")
OBSERVATIONS = f"(SELECT * FROM {SNAPSHOTS} WHERE id_ok AND holder = 1)"
SOURCE_LOG = f"(SELECT * FROM (SELECT *, unnest(failed) AS rule_id FROM {SOURCE}) JOIN {RULES} USING (rule_id))"

FAILED_RULES = "coalesce(array_to_string(failed, ','), '')"
RECORD_COUNTS = """count(*) AS total_records, count(*) FILTER (len(failed) = 0) AS valid_records,
    count(*) FILTER (len(failed) > 0) AS failed_records"""
QUALITY_PCT = "round_even(1000 * valid_records / nullif(total_records, 0), 0) / 10 AS data_quality_pct"
SCORECARD = f"""{RECORD_COUNTS}, {QUALITY_PCT}, count(*) FILTER ('R05' IN failed) AS duplicate_count,
    3 * count(*) - count(order_date) - count(customer_id) - count(amount) AS missing_value_count"""

MISSING = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

COUNTS_VS_ANSWER_KEY = f"""(
    SELECT rule_id, rule_name, (SELECT count(*) FROM planted_defects WHERE defect_type = rule_name) AS expected,
        (SELECT count(*) FROM {SOURCE} WHERE rule_id IN failed) AS found
    FROM {RULES})"""


def exact_amount_sql(numeric_expr: str) -> str:
    """Build SQL that casts the numeric value of ``amount`` to DECIMAL. Nulls stay null; invalid numbers become 0."""
    return f"if(amount IS NULL, NULL, if(isfinite({numeric_expr}), ({numeric_expr})::VARCHAR::DECIMAL(28, 6), 0))"


TEXT_MONEY = exact_amount_sql(parse_number_sql("amount"))
NUMBER_MONEY = exact_amount_sql("amount")

CLEAN_FAULTS = {
    "no_nulls_in_clean": f"list_count([{FIELDS.replace('amount', 'amount::VARCHAR')}]) < 5",
    "no_non_positive_amounts_in_clean": "amount <= 0",
    "no_future_dates_in_clean": "order_date > '2026-09-01'",
    "only_valid_statuses_in_clean": f"status NOT IN {STATUSES}",
}


def check_terms_sql(raw: str, clean: str, log: str, summary: str) -> str:
    """Build a subquery of the four tables' row-level contributions to each check's expected and actual totals."""
    row_checks = "\n".join(
        f"UNION ALL SELECT load_id, '{name}', 0, 1 FROM {clean} WHERE {predicate}"
        for name, predicate in CLEAN_FAULTS.items()
    )
    return f"""(
    SELECT load_id, 'record_count_reconciliation' AS check_name, 1 AS to_expected, 0 AS to_actual FROM {raw}
    UNION ALL SELECT load_id, 'record_count_reconciliation', 0, 1 FROM {clean}
    UNION ALL SELECT load_id, 'record_count_reconciliation', 0, 1 FROM {log} GROUP BY load_id, row_num
    UNION ALL SELECT load_id, 'amount_total_reconciliation', {TEXT_MONEY}, 0 FROM {raw}
    UNION ALL SELECT load_id, 'amount_total_reconciliation', NULL, {NUMBER_MONEY} FROM {clean}
    UNION ALL SELECT load_id, 'amount_total_reconciliation', NULL, max({TEXT_MONEY}) FROM {log}
        GROUP BY load_id, row_num
    UNION ALL SELECT load_id, 'failed_by_rule_matches_summary', 0, (failed_count <>
        (SELECT count(*) FROM {log} WHERE (load_id, rule_name) = (claim.load_id, claim.rule_name)))::INT
        FROM {summary} claim
    UNION ALL SELECT load_id, 'no_duplicate_ids_in_clean', 0, 1 FROM {clean}
        GROUP BY load_id, order_id HAVING count(*) > 1
    UNION ALL SELECT load_id, 'failed_rows_exist_in_raw', 0, 1 FROM {log} ANTI JOIN {raw} USING (load_id, row_num)
    {row_checks})"""


CHECK_NAMES = f"""(SELECT unnest(['record_count_reconciliation', 'amount_total_reconciliation',
    'failed_by_rule_matches_summary', 'no_duplicate_ids_in_clean', 'failed_rows_exist_in_raw']
    || {list(CLEAN_FAULTS)}) AS check_name)"""
CHECK_OUTCOME = """
    round(coalesce(sum(to_expected), if(check_name = 'amount_total_reconciliation', NULL, 0)), 2)::DECIMAL(38, 2)
        AS expected,
    round(coalesce(sum(to_actual), 0), 2)::DECIMAL(38, 2) AS actual, if(expected = actual, 'PASS', 'FAIL') AS result"""


def suite(*tables: str) -> str:
    """Build a query that runs the nine checks across all loads in the raw, clean, log and summary tables."""
    return f"""
    SELECT check_name, {CHECK_OUTCOME}, bool_and(result = 'PASS') OVER () AS all_passed
    FROM {CHECK_NAMES} LEFT JOIN {check_terms_sql(*tables)} USING (check_name) GROUP BY check_name"""
