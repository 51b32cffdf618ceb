"""Daily batch pipeline: land, validate, publish, load, reconcile and report."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from rowproof.audit.reconciliation import reconcile, require_all_passed
from rowproof.errors import InputError
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy
from rowproof.plans.batch import BatchResult, validate_batch
from rowproof.plans.loading import load_results, read_loaded_tables
from rowproof.reports import dashboard
from rowproof.sources.csv import with_missing_as_null
from rowproof.sources.database import Database, replace_tables
from rowproof.sources.landing import LandingStore

CHECKS_TABLE = "reconciliation_checks"
SCORECARD_TABLE = "quality_scorecard"
FAILED_RULES_TABLE = "failed_rules"


@dataclass(frozen=True)
class DailyRun:
    """Validation and reconciliation results of a completed run."""

    batch: BatchResult
    checks: DataFrame


def run_daily_pipeline(
    batch_df: DataFrame,
    landing: LandingStore,
    database: Database,
    day: date,
    *,
    run_time: datetime | None = None,
    policy: OrderPolicy = STANDARD_POLICY,
    strict: bool = True,
) -> DailyRun:
    """Run all stages for one day's batch. Rerunning the same day overwrites its files and tables.

    In ``strict`` mode, a failed check raises ``ChecksFailedError`` after all outputs are written.
    """
    latest_date = landing.latest_date()
    if latest_date and latest_date > day:
        raise InputError(
            f"The store already holds the snapshot of {latest_date}; backfill {day} instead"
        )
    observation = Observation()
    landing.land(batch_df.observe(observation, count("*").alias("rows")), day)
    landed_df = landing.read_landed(landing.require_latest_date())
    input_df = with_missing_as_null(landed_df.drop("snapshot_date"), ORDER_FIELDS)

    result = validate_batch(
        input_df,
        landing.results_folder(day),
        policy.rules,
        total_records=observation.get["rows"],
    )
    materialized_df = result.validation.flagged.select(*input_df.columns)
    load_results(
        materialized_df,
        landing.results_folder(day),
        database,
        run_time or datetime.now(),
    )

    reports = {
        CHECKS_TABLE: reconcile(read_loaded_tables(database, policy)),
        SCORECARD_TABLE: dashboard.scorecard(result.validation),
        FAILED_RULES_TABLE: dashboard.failed_rules(result.validation),
    }
    replace_tables(database, reports)
    run = DailyRun(result, database.read(CHECKS_TABLE))
    if strict:
        require_all_passed(run.checks)
    return run
