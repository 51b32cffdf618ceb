"""Read order files from external producers, where each file may have its own schema or be malformed.

Spark's CSV reader applies one schema to all files, and cannot distinguish a short record from empty
fields or detect a file truncated inside quotes. Each file is therefore loaded as one row, with its
text in ``content_text``, and parsed with built-in expressions. This needs no shuffle or Python UDF,
but each file must fit in a task's memory; use ``exports`` to read a very large export instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    get,
    lit,
    nullifzero,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from rowproof.functions.csv_text import split_fields, split_records
from rowproof.functions.text import concat_matching_names
from rowproof.operators.ordered import with_running_aggregates
from rowproof.orders import ORDER_FIELDS
from rowproof.sources.csv import FIRST_ROW_NUM, nullify_missing
from rowproof.sources.inference import infer_column_types
from rowproof.sources.scratch import materialize

OK = "OK"
UNCLOSED_QUOTE = "UNCLOSED_QUOTE"
MISSING_COLUMN = "MISSING_COLUMN"
LONG_RECORD = "LONG_RECORD"


@dataclass(frozen=True)
class RawScan:
    """Parsed records from a set of files, plus a placeholder row for each file that yields no records."""

    rows: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame) -> "RawScan":
        """Parse files, given as ``object_key``, ``snapshot_date`` and ``content_text``, into records."""
        exploded_df = _explode_records(files_df, "snapshot_date", "verdict", "places")
        field_exprs = {
            name: nullify_missing(try_element_at("fields", col("places")[name]))
            for name in ORDER_FIELDS
        }
        return cls(exploded_df.withColumns(field_exprs).drop("places", "fields"))

    def stored(self) -> "RawScan":
        """Return a materialized copy of the scan so that the files are read only once."""
        return RawScan(materialize(self.rows))

    def records(self) -> DataFrame:
        """Return the records from readable files; ``file_row`` starts at 2 in each file."""
        records_df = self.rows.filter(col("file_row").isNotNull())
        return records_df.select(
            "snapshot_date", "object_key", "file_row", *ORDER_FIELDS
        )

    def numbered_records(self) -> DataFrame:
        """Return the records with a ``row_num`` that starts at 2 and continues across a snapshot's files in key order."""
        records_df = self.records()
        counts_df = records_df.groupBy("snapshot_date", "object_key").count()
        offsets_df = with_running_aggregates(
            counts_df,
            ["object_key"],
            within=["snapshot_date"],
            sums={"before": col("count")},
        )
        row_num = (col("before") + col("file_row")).alias("row_num")
        joined_df = records_df.join(
            offsets_df.select("object_key", "before"), "object_key"
        )
        return joined_df.select(
            "snapshot_date", row_num, "object_key", "file_row", *ORDER_FIELDS
        )

    def unreadable(self) -> DataFrame:
        """Return the unreadable files with their failure reason and raw text."""
        return _select_unreadable_files(self.rows)


@dataclass(frozen=True)
class ColumnScan:
    """Like ``RawScan``, but with each file's own ``header`` and all ``fields`` of each record."""

    rows: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame) -> "ColumnScan":
        """Parse files, given as ``object_key`` and ``content_text``, into records and materialize them.

        Without materialization, Spark would push a filter on ``verdict`` down below the parsing step,
        reparsing the whole file for every record that it compares with the header.
        """
        return cls(materialize(_explode_records(files_df, "verdict", "header")))

    def types(self) -> DataFrame:
        """Return the inferred type and non-numeric value statistics for each column of each readable file."""
        return infer_column_types(self.rows.filter(col("verdict") == OK), "object_key")

    def unreadable(self) -> DataFrame:
        """Return the unreadable files with their failure reason and raw text."""
        return _select_unreadable_files(self.rows)


def audit_structure(files_df: DataFrame) -> DataFrame:
    """Report whether each file is readable and how its schema differs from the five order fields."""
    positions = [col("places")[name] for name in ORDER_FIELDS]
    matched_positions = array_compact(array(*positions))
    num_columns = array_size("header")
    metrics = {
        "missing_columns": concat_matching_names(
            {name: pos.isNull() for name, pos in zip(ORDER_FIELDS, positions)}
        ),
        "extra_columns": num_columns - array_size(matched_positions),
        "reordered": matched_positions != sort_array(matched_positions),
        "record_count": array_size("records").cast("long"),
        "short_records": array_size(
            F.filter("records", lambda record: array_size(record) < num_columns)
        ).cast("long"),
        "long_records": array_size(
            F.filter("records", lambda record: array_size(record) > num_columns)
        ).cast("long"),
    }
    is_parseable = col("verdict") != UNCLOSED_QUOTE
    return _with_structure(files_df).select(
        "object_key",
        "verdict",
        *[when(is_parseable, metric).alias(name) for name, metric in metrics.items()]
    )


def infer_types_by_file(files_df: DataFrame) -> DataFrame:
    """Return the inferred type and non-numeric value statistics for each column of each readable file."""
    return ColumnScan.of(files_df).types()


def _explode_records(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode files into one row per record, with ``file_row`` and ``fields``.

    A file that yields no records gets a placeholder row, which includes its text if the file is unreadable.
    """
    is_readable = col("verdict") == OK
    parsed_df = _with_structure(files_df).withColumn(
        "content_text", when(~is_readable, col("content_text"))
    )
    records = posexplode_outer(when(is_readable, col("records"))).alias(
        "position", "fields"
    )
    exploded_df = parsed_df.select(
        "object_key", *passthrough_cols, "content_text", records
    )
    return exploded_df.withColumn(
        "file_row", (col("position") + FIRST_ROW_NUM).cast("long")
    ).drop("position")


def _select_unreadable_files(df: DataFrame) -> DataFrame:
    return df.filter(col("verdict") != OK).select(
        "object_key", "verdict", "content_text"
    )


def _with_structure(files_df: DataFrame) -> DataFrame:
    """Add ``header``, ``records``, ``places`` (the header positions of the order fields) and ``verdict``."""
    positions = [
        nullifzero(array_position("header", name).cast("int")).alias(name)
        for name in ORDER_FIELDS
    ]
    has_missing_column = array_size(array_except(lit(list(ORDER_FIELDS)), "header")) > 0
    has_long_record = exists(
        "records", lambda record: array_size(record) > array_size("header")
    )
    verdict = (
        when(col("table").isNull(), UNCLOSED_QUOTE)
        .when(has_missing_column, MISSING_COLUMN)
        .when(has_long_record, LONG_RECORD)
        .otherwise(OK)
    )
    return (
        files_df.withColumn("text", regexp_replace("content_text", r"\A\ufeff", ""))
        .withColumn("table", transform(split_records(col("text")), split_fields))
        .withColumn("header", coalesce(get("table", 0), array()))
        .withColumn("records", F.slice("table", 2, array_size("table")))
        .withColumns({"places": struct(*positions), "verdict": verdict})
        .drop("text", "table")
    )
