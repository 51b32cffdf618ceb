"""Infer numeric types for string columns from their values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, posexplode, when

from rowproof.functions.parsing import matches, parse_number
from rowproof.sources.csv import nullify_missing

INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"


def infer_column_types(records_df: DataFrame, *group_by: str) -> DataFrame:
    """Return the ``inferred_type``, null count and non-numeric value statistics per group and column.

    ``records_df`` has the array columns ``header`` and ``fields``, and a ``file_row`` that is null on the
    placeholder row of a file with no records. A column is ``string`` if it has no records or any non-numeric
    value, ``bigint`` if every value is a non-null 64-bit integer literal, and ``double`` otherwise.
    """
    cells_df = records_df.select(
        *group_by,
        "file_row",
        "fields",
        posexplode("header").alias("place", "column_name")
    )
    cells_df = cells_df.withColumn(
        "value", nullify_missing(get("fields", col("place")))
    )
    value = col("value")
    record_count = count("file_row")
    is_text = value.isNotNull() & parse_number(value).isNull()
    is_integer = matches(value, INTEGER_PATTERN) & value.try_cast("long").isNotNull()
    inferred_type = (
        when((count_if(is_text) > 0) | (record_count == 0), "string")
        .when(count_if(is_integer) == record_count, "bigint")
        .otherwise("double")
    )
    return cells_df.groupBy(
        *group_by, (col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        (record_count - count(value)).alias("null_count"),
        count_if(is_text).alias("text_count"),
        F.min(when(is_text, col("file_row"))).alias("first_text_row"),
    )
