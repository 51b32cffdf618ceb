"""Read and write CSV with headers using Spark's built-in data source, configured for lossless round trips.

Use this for files written by the library. External files may be malformed in ways that Spark's reader
does not detect, so they are read with ``exports`` or ``raw_files``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from rowproof.session import run_concurrently

# The header is line 1, so a file's first record is number 2.
FIRST_ROW_NUM = 2

# Tokens that spreadsheets and data tools use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Sentinel that matches no real value, so an unquoted empty field is null and a quoted one stays an empty string.
UNUSED_NULL_MARKER = "\uffffnull\uffff"
# Spark's default formats truncate timestamps to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV is not splittable (one task reads each file), so cap the file size.
RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the folder with ``rows``. With ``partition_by``, overwrite only the partitions being written."""
    writer = rows.write.mode("overwrite").options(
        **DIALECT, **TIME_FORMATS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).csv(
        path
    )


def write_csv_folders(outputs: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple folders concurrently, each with its own DataFrame."""
    spark = next(iter(outputs.values())).sparkSession
    run_concurrently(
        spark, *[partial(write_csv, rows, path) for path, rows in outputs.items()]
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly. Fail if the header or a value does not match the schema."""
    reader = spark.read.options(
        **DIALECT, multiLine=True, enforceSchema=False, nullValue=UNUSED_NULL_MARKER
    )
    return reader.options(mode="FAILFAST", **options).schema(schema).csv(path)


def with_missing_as_null(
    rows: DataFrame, fields: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in the given fields."""
    return rows.withColumns(
        {field: nullify_missing(col(f"`{field}`"), tokens) for field in fields}
    )


def nullify_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return null if the text is a missing-value token, otherwise return it unchanged."""
    return when(~text.isin(list(tokens)), text)
