"""Read, overwrite and append to named tables, stored as Parquet folders or in a Spark catalog database."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowproof.session import run_concurrently


@dataclass(frozen=True)
class FolderDatabase:
    """Tables stored as ``NAME.parquet`` under a single folder."""

    spark: SparkSession
    folder: str

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the table. Passing a schema avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._path(table))

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(table))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


@dataclass(frozen=True)
class CatalogDatabase:
    """Tables in an existing database of the session's catalog, stored in the catalog's default format."""

    spark: SparkSession
    name: str

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the table, selecting only the columns in ``schema`` if one is given."""
        df = self.spark.table(f"{self.name}.{table}")
        return df.select(*StructType.fromDDL(schema).fieldNames()) if schema else df

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").saveAsTable(f"{self.name}.{table}")

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").saveAsTable(f"{self.name}.{table}")


Database = FolderDatabase | CatalogDatabase


def replace_tables(database: Database, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple tables concurrently."""
    run_concurrently(
        database.spark,
        *[partial(database.replace, table, df) for table, df in tables.items()],
    )


def open_database(spark: SparkSession, location: str) -> Database:
    """Return a ``FolderDatabase`` if the location contains a slash, otherwise a ``CatalogDatabase``."""
    return (
        FolderDatabase(spark, location)
        if "/" in location
        else CatalogDatabase(spark, location)
    )
