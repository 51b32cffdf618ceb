"""Queries that track order changes and data quality across daily snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rowproof.orders import STANDARD_POLICY
from rowproof.queries import shared_sql as sql
from rowproof.queries.tables import order_snapshots
from rowproof.reports import dashboard, drift, snapshots


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each calendar day for a missing snapshot or a sharp drop in row count."""
    return snapshots.check_snapshot_completeness(order_snapshots(spark, data_dir))


SNAPSHOT_CALENDAR_SQL = """
WITH sizes AS (SELECT snapshot_date, count(*) AS size FROM order_snapshots GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM sizes)
SELECT calendar_date, coalesce(own.size, 0) AS record_count, earlier.snapshot_date AS previous_date,
    earlier.size AS previous_count,
    CASE WHEN own.size IS NULL THEN 'MISSING' WHEN own.size < earlier.size / 2 THEN 'SHRUNK' ELSE 'OK' END AS verdict
FROM days LEFT JOIN sizes own ON own.snapshot_date = calendar_date
ASOF LEFT JOIN sizes earlier ON calendar_date > earlier.snapshot_date"""


def quality_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard scorecard for each snapshot, deriving the quality trend directly from the data."""
    return dashboard.scorecard(
        STANDARD_POLICY.validate_snapshots(order_snapshots(spark, data_dir))
    )


QUALITY_BY_SNAPSHOT_SQL = (
    f"SELECT snapshot_date, {sql.SCORECARD} FROM {sql.SNAPSHOTS} GROUP BY snapshot_date"
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders added, removed or changed between consecutive snapshots."""
    return snapshots.diff_snapshots(order_snapshots(spark, data_dir))


SNAPSHOT_DIFF_SQL = f"""
WITH steps AS (
    SELECT snapshot_date AS this_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM order_snapshots GROUP BY snapshot_date QUALIFY previous_date IS NOT NULL),
later AS (FROM {sql.OBSERVATIONS} JOIN steps ON snapshot_date = this_date),
earlier AS (FROM {sql.OBSERVATIONS} JOIN steps ON snapshot_date = previous_date)
SELECT this_date AS snapshot_date, order_id, previous_date,
    CASE WHEN earlier.row_num IS NULL THEN 'ADDED' WHEN later.row_num IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
        AS change_type,
    if(change_type <> 'CHANGED', '', concat_ws(',',
        if(later.customer_id IS DISTINCT FROM earlier.customer_id, 'customer_id', NULL),
        if(later.order_date IS DISTINCT FROM earlier.order_date, 'order_date', NULL),
        if(later.amount IS DISTINCT FROM earlier.amount, 'amount', NULL),
        if(later.status IS DISTINCT FROM earlier.status, 'status', NULL))) AS changed_fields
FROM later FULL JOIN earlier USING (this_date, previous_date, order_id)
WHERE change_type <> 'CHANGED' OR changed_fields <> ''"""


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status regresses between snapshots."""
    return snapshots.find_status_regressions(order_snapshots(spark, data_dir))


STATUS_REGRESSIONS_SQL = f"""
SELECT order_id, snapshot_date, status, lag(snapshot_date) OVER life AS previous_date,
    lag(status) OVER life AS previous_status
FROM {sql.OBSERVATIONS} WHERE status IN {sql.STATUSES}
WINDOW life AS (PARTITION BY order_id ORDER BY snapshot_date)
QUALIFY (previous_status = 'Shipped' AND status = 'Pending')
    OR (previous_status IN ('Delivered', 'Cancelled') AND status <> previous_status)"""


def rule_regression_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's failure rate per snapshot and flag spikes."""
    return snapshots.detect_failure_rate_spikes(order_snapshots(spark, data_dir))


RULE_REGRESSION_ALERTS_SQL = f"""
SELECT snapshot_date, rule_id, failed_count, failed_count / size AS failure_rate,
    sum(failed_count) OVER baseline / sum(size) OVER baseline AS baseline_rate,
    coalesce(failed_count >= 5 AND failed_count * sum(size) OVER baseline > 2 * size * sum(failed_count) OVER baseline,
        false) AS alert
FROM (
    SELECT snapshot_date, rule_id, count(*) AS size, count(*) FILTER (rule_id IN failed) AS failed_count
    FROM {sql.SNAPSHOTS}, {sql.RULES} GROUP BY ALL)
WINDOW baseline AS (PARTITION BY rule_id ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def defect_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of defects repaired at the source and the time to repair for each rule."""
    return snapshots.compute_repair_times(order_snapshots(spark, data_dir))


DEFECT_REPAIR_TIMES_SQL = f"""
WITH states AS (
    SELECT rule_id, order_id, snapshot_date, rule_id IN failed AS failing,
        min(snapshot_date) FILTER (rule_id NOT IN failed)
            OVER (PARTITION BY rule_id, order_id ORDER BY snapshot_date DESC) AS repaired_on
    FROM {sql.OBSERVATIONS}, {sql.RULES}),
episodes AS (
    SELECT rule_id, order_id, repaired_on - min(snapshot_date) AS took FROM states WHERE failing
    GROUP BY rule_id, order_id, repaired_on)
SELECT rule_id, count(order_id) AS episodes, count(took) AS repaired, count(order_id) - count(took) AS still_open,
    avg(took) AS mean_days, median(took)::DOUBLE AS median_days, max(took)::INT AS max_days
FROM {sql.RULES} LEFT JOIN episodes USING (rule_id) WHERE rule_id NOT IN ('R04', 'R05') GROUP BY rule_id"""


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure amount and status drift in each snapshot's valid rows, using the first snapshot as the baseline."""
    return drift.compute_drift(order_snapshots(spark, data_dir))


DISTRIBUTION_DRIFT_SQL = f"""
WITH valid AS (
    SELECT snapshot_date, number, status, count(*) OVER (PARTITION BY snapshot_date) AS size
    FROM {sql.SNAPSHOTS} WHERE len(failed) = 0),
sizes AS (SELECT DISTINCT snapshot_date, size FROM valid),
baseline AS (FROM valid WHERE snapshot_date = (SELECT min(snapshot_date) FROM order_snapshots)),
weighted AS (
    SELECT snapshot_date, number, status, (SELECT count(*) FROM baseline) AS weight FROM valid
    UNION ALL SELECT sizes.snapshot_date, number, status, -sizes.size FROM sizes, baseline),
amounts AS (
    SELECT snapshot_date, abs(sum(weight) OVER (PARTITION BY snapshot_date ORDER BY number)) AS gap FROM weighted),
statuses AS (SELECT snapshot_date, abs(sum(weight)) / 2 AS gap FROM weighted GROUP BY snapshot_date, status),
days AS (
    SELECT DISTINCT snapshot_date, size, nullif(size * (SELECT count(*) FROM baseline), 0) AS unit
    FROM order_snapshots LEFT JOIN sizes USING (snapshot_date))
SELECT snapshot_date, coalesce(size, 0) AS valid_records,
    (SELECT max(gap) FROM amounts WHERE snapshot_date = days.snapshot_date) / unit AS amount_distance,
    (SELECT sum(gap) FROM statuses WHERE snapshot_date = days.snapshot_date) / unit AS status_distance
FROM days"""
