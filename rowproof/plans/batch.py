"""Validate one batch and write its three outputs: the valid rows, the failure log and the summary."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowproof.faults.scoring import (
    Score,
    join_answer_key_with_log,
    find_false_negatives,
    find_false_positives,
)
from rowproof.operators.rules import Rule
from rowproof.operators.validation import (
    RECORD_COUNTS,
    Validation,
    data_quality_pct,
    require_counts_reconciled,
    validate,
)
from rowproof.orders import LOG_SCHEMA, ORDER_FIELDS, STANDARD_POLICY, SUMMARY_SCHEMA
from rowproof.sources import folders
from rowproof.sources.csv import read_csv, write_csv_folders
from rowproof.sources.scratch import materialize

VALID_OUTPUT = "orders_valid"
LOG_OUTPUT = "failed_records"
SUMMARY_OUTPUT = "validation_summary"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """The three outputs of a validation, read back from their CSV files."""

    valid: DataFrame
    log: DataFrame
    summary: DataFrame

    @classmethod
    def read(cls, folder: str, batch_df: DataFrame) -> "Outputs":
        """Read a batch's outputs, deriving the schema of the valid rows from ``batch_df``.

        The failure log's first column may be named ``row_num`` or ``row_number``.
        """
        spark = batch_df.sparkSession
        log_path = output_path(folder, LOG_OUTPUT)
        log_file = folders.find_data_file(spark, log_path)
        has_row_number = log_file and folders.read_first_line(
            spark, log_file
        ).startswith("row_number,")
        log_df = read_csv(
            spark,
            log_path,
            (
                LOG_SCHEMA.replace("row_num", "row_number")
                if has_row_number
                else LOG_SCHEMA
            ),
        )
        return cls(
            read_csv(
                spark,
                output_path(folder, VALID_OUTPUT),
                batch_df.drop("row_num").schema,
            ),
            log_df.withColumnRenamed("row_number", "row_num"),
            read_csv(spark, output_path(folder, SUMMARY_OUTPUT), SUMMARY_SCHEMA),
        )


@dataclass(frozen=True)
class BatchResult:
    """A validated batch whose outputs have been written and reconciled with the input row count."""

    validation: Validation
    outputs: Outputs
    counts: dict[str, int]

    def with_figures(self, df: DataFrame) -> DataFrame:
        """Add the batch's record counts and quality percentage as constant columns."""
        count_columns = {
            name: lit(self.counts[name]).cast("long") for name in RECORD_COUNTS
        }
        return df.withColumns(count_columns).select("*", data_quality_pct())


def output_path(folder: str, name: str) -> str:
    return f"{folder}/output={name}"


def build_output_tables(validation: Validation) -> dict[str, DataFrame]:
    """Return the three outputs keyed by name. The log is sorted by row for easy comparison with the source."""
    log_df = validation.failure_log(*ORDER_FIELDS)
    return {
        VALID_OUTPUT: validation.valid_rows().drop("row_num"),
        LOG_OUTPUT: log_df.orderBy(*validation.batch_by, "row_num", "rule_id"),
        SUMMARY_OUTPUT: validation.summary(),
    }


def validate_batch(
    batch_df: DataFrame,
    folder: str,
    rules: Sequence[Rule] = STANDARD_POLICY.rules,
    number_heading: str = "row_num",
    total_records: int | None = None,
) -> BatchResult:
    """Validate a batch and overwrite its three outputs, raising if the written row counts do not reconcile.

    ``number_heading`` names the log's first column, either ``row_num`` or ``row_number``. Pass
    ``total_records`` to save a scan if the batch has already been counted.
    """
    validation = validate(batch_df, rules).stored()
    tables = build_output_tables(validation)
    _write_outputs(
        folder,
        tables
        | {LOG_OUTPUT: tables[LOG_OUTPUT].withColumnRenamed("row_num", number_heading)},
    )
    outputs = Outputs.read(folder, batch_df)
    counts = require_counts_reconciled(
        batch_df if total_records is None else total_records, outputs.valid, outputs.log
    )
    logger.info(
        "Validated %(total_records)d records: %(valid_records)d valid, %(failed_records)d failed",
        counts,
    )
    return BatchResult(validation, outputs, counts)


def score_batch(result: BatchResult, answer_key_df: DataFrame, folder: str) -> Score:
    """Score the written log against an answer key, and write false negatives, false positives and the overall result.

    Mismatches do not raise, because they indicate a problem with the rules or the answer key, not the batch.
    """
    joined_df = materialize(join_answer_key_with_log(answer_key_df, result.outputs.log))
    rules = result.validation.rules
    score = Score.of(joined_df, rules)
    reports = {
        "missed_defects": find_false_negatives(joined_df, rules),
        "false_alarms": find_false_positives(joined_df, rules),
        "answer_key_verdict": score.overall(),
    }
    _write_outputs(folder, reports)
    return score


def _write_outputs(folder: str, outputs: dict[str, DataFrame]) -> None:
    write_csv_folders({output_path(folder, name): df for name, df in outputs.items()})
