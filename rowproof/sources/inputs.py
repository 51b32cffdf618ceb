"""Read user-specified job inputs: CSV with a header, Parquet, or a catalog table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    monotonically_increasing_id,
)

from rowproof.errors import InputError
from rowproof.operators.ordered import with_running_aggregates
from rowproof.orders import ORDER_FIELDS
from rowproof.sources import folders
from rowproof.sources.csv import FIRST_ROW_NUM, MISSING_TOKENS
from rowproof.sources.exports import Export
from rowproof.sources.scratch import materialize

CSV, PARQUET, TABLE = "csv", "parquet", "table"
ROWS_PER_RUN = 2**20


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet or CSV file or folder, or a catalog table. CSV column types are inferred."""
    source_format = _detect_source_format(spark, source)
    if source_format == CSV:
        return Export.read(spark, source).with_inferred_types()
    return (
        spark.read.parquet(source) if source_format == PARQUET else spark.table(source)
    )


def read_orders(
    spark: SparkSession, source: str, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read a batch with a ``row_num`` and the five order fields as strings. Extra columns are preserved.

    Files without a ``row_num`` are numbered in file order; catalog tables are unordered and must provide one.
    Row numbers from the source must be non-null and unique, or duplicate ids would go undetected.
    """
    source_format = _detect_source_format(spark, source)
    export = Export.read(spark, source) if source_format == CSV else None
    orders_df = export.as_text(missing) if export else read_source(spark, source)
    _require_columns(orders_df, ORDER_FIELDS, source)
    if source_format == TABLE or "row_num" in (export or orders_df).columns:
        _require_row_numbers(orders_df, source)
    elif source_format == PARQUET:
        orders_df = _add_row_numbers_in_file_order(orders_df)
    return orders_df.withColumns(
        {field: col(field).cast("string") for field in ORDER_FIELDS}
    )


def read_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Read order snapshots, requiring a ``snapshot_date`` and a ``row_num`` that is unique within each date."""
    snapshots_df = read_source(spark, source)
    _require_columns(snapshots_df, ORDER_FIELDS, source)
    _require_row_numbers(snapshots_df, source, "snapshot_date")
    return snapshots_df


def read_answer_key(spark: SparkSession, source: str) -> DataFrame:
    """Read an answer key whose row number column is named either ``row_num`` or ``row_number``."""
    answer_key_df = read_source(spark, source).withColumnRenamed(
        "row_number", "row_num"
    )
    _require_columns(answer_key_df, ["row_num", "defect_type"], source)
    return answer_key_df.select(col("row_num").cast("long"), "defect_type")


def _add_row_numbers_in_file_order(scan_df: DataFrame) -> DataFrame:
    """Add ``row_num`` to a file scan, starting at 2 and continuing across files in path order.

    Generated ids are consecutive within a split, so each chunk's offset is the cumulative row count
    of the preceding chunks. A chunk has at most ``ROWS_PER_RUN`` rows, regardless of file size.
    """
    chunk_keys = ["_path", "_split", "_run"]
    tagged_df = scan_df.select(
        "*",
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_id"),
    )
    tagged_df = materialize(tagged_df).withColumn(
        "_run", expr(f"_id DIV {ROWS_PER_RUN}")
    )
    chunks_df = tagged_df.groupBy(*chunk_keys).agg(
        count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    chunks_df = with_running_aggregates(
        chunks_df, chunk_keys, sums={"_before": col("_rows")}
    )
    row_num = col("_before") + col("_id") - col("_first_id") + FIRST_ROW_NUM
    numbered_df = tagged_df.join(chunks_df, chunk_keys).withColumn("row_num", row_num)
    return numbered_df.drop(*chunks_df.columns, "_id")


def _require_columns(df: DataFrame, columns: Sequence[str], source: str) -> None:
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise InputError(f"{source} has no column {', '.join(missing_cols)}")


def _require_row_numbers(df: DataFrame, source: str, *batch_by: str) -> None:
    key_cols = [*batch_by, "row_num"]
    _require_columns(df, key_cols, source)
    is_invalid = greatest(col("count") > 1, *[isnull(name) for name in key_cols])
    if bad_row := df.groupBy(*key_cols).count().filter(is_invalid).first():
        null_cols = [name for name in key_cols if bad_row[name] is None]
        reason = (
            f"a row without a usable {null_cols[0]}"
            if null_cols
            else f"the row_num {bad_row.row_num} more than once"
        )
        raise InputError(f"{source} has {reason}")


def _detect_source_format(spark: SparkSession, source: str) -> str:
    """Detect the format from the extension of the path or of a data file under it, defaulting to CSV.

    A source with neither a known extension nor a slash is treated as a catalog table.
    """
    if source.rstrip("/").endswith(".parquet"):
        return PARQUET
    if source.endswith(".csv"):
        return CSV
    if "/" not in source:
        return TABLE
    return (
        PARQUET
        if (folders.find_data_file(spark, source) or "").endswith(".parquet")
        else CSV
    )
