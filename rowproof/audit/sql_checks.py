"""User-defined checks written as Spark SQL queries over named tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NullType, NumericType

from rowproof.errors import RuleError
from rowproof.functions.ratios import PASS, verdict
from rowproof.operators.tally import stack

CHECK_COLUMNS = ("check_name", "expected", "actual", "result")


def run_sql_checks(
    statements: Sequence[str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run SQL checks, returning one row per statement with an overall ``all_passed`` flag.

    Each statement must return one row of name, expected, actual and result. Anything other than a
    single PASS row fails that check without stopping the others. The tables are scoped to these
    statements, so existing session views are not affected.
    """
    if not statements:
        raise RuleError("There are no SQL checks to run")
    result_dfs = [
        _build_check_result(_run_query(statement, tables), check_number)
        for check_number, statement in enumerate(statements, 1)
    ]
    return combine_check_reports(*result_dfs)


def combine_check_reports(*report_dfs: DataFrame) -> DataFrame:
    """Union the reports, keeping one row per check and setting ``all_passed`` on each.

    ``expected`` and ``actual`` stay numeric if all checks return numbers; otherwise they are cast to string.
    """
    value_cols = ("expected", "actual")
    data_types = [df.schema[name].dataType for df in report_dfs for name in value_cols]
    if not all(
        isinstance(data_type, NumericType | NullType) for data_type in data_types
    ):
        report_dfs = [
            df.withColumns({name: col(name).cast("string") for name in value_cols})
            for df in report_dfs
        ]
    combined_df = stack(report_dfs).agg(
        collect_list(struct(*CHECK_COLUMNS)).alias("checks"),
        bool_and(col("result").eqNullSafe(PASS)).alias("all_passed"),
    )
    return combined_df.select(inline("checks"), "all_passed")


def _run_query(statement: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{body}\n)", **tables)


def _build_check_result(df: DataFrame, check_number: int) -> DataFrame:
    if len(df.columns) != len(CHECK_COLUMNS):
        raise RuleError(
            f"SQL check {check_number} must give {', '.join(CHECK_COLUMNS)}, but gives {', '.join(df.columns)}"
        )
    return df.toDF(*CHECK_COLUMNS).agg(
        coalesce(
            F.min("check_name").cast("string"), lit(f"sql_check_{check_number}")
        ).alias("check_name"),
        F.min("expected").alias("expected"),
        F.min("actual").alias("actual"),
        verdict((count("*") == 1) & (F.min("result").cast("string") == PASS)).alias(
            "result"
        ),
    )
