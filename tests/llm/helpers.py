"""Builders for small test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "leaks",
    "digest",
    "class_id",
    "spans",
    "version",
    "remainder",
    "_salt",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", records)


def make_pages_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    return make_df(spark, "page_id BIGINT, url STRING, html STRING", records)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_input_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == f"own {name}"
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
    )


def words(seed: int, num_words: int) -> list[str]:
    """Generate random lowercase words. Different seeds produce no overlapping passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))
