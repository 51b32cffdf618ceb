"""Ingestion jobs for raw files delivered to the landing store by upstream sources."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import StructType

from rowproof.errors import InputError
from rowproof.functions.parsing import parse_date, parse_number
from rowproof.functions.text import concat_matching_names
from rowproof.operators.tally import stack
from rowproof.orders import (
    ORDER_FIELDS,
    STANDARD_POLICY,
    TYPED_VALUES_SCHEMA,
    OrderPolicy,
)
from rowproof.plans.batch import BatchResult, validate_batch
from rowproof.sources.csv import with_missing_as_null
from rowproof.sources.landing import LandingStore
from rowproof.sources.raw_files import ColumnScan, RawScan
from rowproof.sources.scratch import store

TYPED_SCHEMA = f"order_id STRING, {TYPED_VALUES_SCHEMA}"
PARSERS = {"string": lambda text: text, "date": parse_date, "double": parse_number}

logger = logging.getLogger(__name__)


def scan_store(landing: LandingStore, folder: str, day: date | None = None) -> RawScan:
    """Scan the raw files for one or all dates once, copying unreadable files to ``folder/unreadable``."""
    scan = RawScan.of(landing.raw_files(day)).stored()
    _quarantine_unreadable_files(scan, folder)
    return scan


def read_received_snapshots(landing: LandingStore, dates: Sequence[date]) -> DataFrame:
    """Read the numbered records for the given dates, whether landed by this pipeline or delivered from upstream.

    Unreadable upstream files are copied to ``intake/date=D/unreadable`` in the landing store.
    """
    landed_dates = [day for day in dates if landing.was_landed(day)]
    dfs = (
        [with_missing_as_null(landing.read_landed(*landed_dates), ORDER_FIELDS)]
        if landed_dates
        else []
    )
    for day in sorted(set(dates) - set(landed_dates)):
        if day not in landing.dates():
            raise InputError(f"There is no raw file under {landing.raw_folder(day)}")
        dfs.append(
            scan_store(
                landing, f"{landing.root}/intake/date={day}", day
            ).numbered_records()
        )
    return stack(dfs).select("snapshot_date", "row_num", *ORDER_FIELDS)


def validate_latest(
    landing: LandingStore, folder: str, policy: OrderPolicy = STANDARD_POLICY
) -> BatchResult:
    """Validate the latest snapshot's files as one batch and write its outputs to ``folder``."""
    scan = scan_store(landing, folder, landing.require_latest_date())
    return validate_batch(
        store(scan.numbered_records(), f"{folder}/records"), folder, policy.rules
    )


def ingest_snapshots(landing: LandingStore, folder: str) -> DataFrame:
    """Write all raw records with row numbers to ``folder/records``, partitioned by date. Reruns overwrite it."""
    return write_partitioned_by_date(
        scan_store(landing, folder).numbered_records(), f"{folder}/records"
    )


def write_partitioned_by_date(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, partitioned by ``snapshot_date``, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("snapshot_date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_typed(
    landing: LandingStore, folder: str, schema: str = TYPED_SCHEMA
) -> DataFrame:
    """Return raw records parsed to ``schema``, writing those that fail to ``folder/quarantine`` as strings."""
    raw_df = scan_store(landing, folder).records()
    parsed_columns = {
        field.name: PARSERS[field.dataType.typeName()](col(field.name))
        for field in StructType.fromDDL(schema)
    }
    invalid_fields = concat_matching_names(
        {
            field: isnotnull(field) & value.isNull()
            for field, value in parsed_columns.items()
        }
    )
    store(
        raw_df.filter(invalid_fields != "").withColumn("misfit_fields", invalid_fields),
        f"{folder}/quarantine",
    )
    return raw_df.filter(invalid_fields == "").withColumns(parsed_columns)


def infer_types(landing: LandingStore, folder: str) -> DataFrame:
    """Infer column types for each readable raw file, copying unreadable files to ``folder/unreadable``."""
    scan = ColumnScan.of(landing.raw_files())
    _quarantine_unreadable_files(scan, folder)
    return scan.types()


def _quarantine_unreadable_files(scan: RawScan | ColumnScan, folder: str) -> None:
    unreadable_df = store(scan.unreadable(), f"{folder}/unreadable")
    for reason, file_count, example_key in (
        unreadable_df.groupBy("verdict").agg(count("*"), F.min("object_key")).collect()
    ):
        logger.warning(
            "Set %d raw files aside in %s/unreadable: %s, such as %r",
            file_count,
            folder,
            reason,
            example_key,
        )
