"""Read input tables by name from a folder of Parquet files, CSV files or imported store tables."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from knotwork.runtime import run_concurrently
from knotwork.sources import files
from knotwork.sources.csv import read_csv
from knotwork.sources.schemas import SCHEMAS, check_schema, get_schema
from knotwork.sources.store import Store


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table from ``folder``.

    Tries ``<table>.parquet``, then ``<table>.csv`` (each may be a file or a folder), then a store
    dataset named ``table``.
    """
    parquet_path = f"{folder}/{table}.parquet"
    csv_path = f"{folder}/{table}.csv"
    if files.exists(spark, parquet_path):
        return spark.read.schema(SCHEMAS[table]).parquet(parquet_path)
    if files.exists(spark, csv_path):
        return read_csv(spark, csv_path, get_schema(table))
    if (store := Store(spark, folder)).exists(table):
        return store.read(table).select(get_schema(table).names)
    raise FileNotFoundError(f"Found neither {parquet_path} nor {csv_path}")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several input tables and return them in the requested order."""
    return [read_table(spark, folder, table) for table in tables]


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the declared schema of an input table."""
    return spark.read.schema(SCHEMAS[table]).parquet().limit(0)


def read_existing_tables(
    spark: SparkSession, folder: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the requested tables that exist in ``folder``, keyed by name. Raise if none exist."""
    dfs_by_table = {}
    for table in tables:
        with suppress(FileNotFoundError):
            dfs_by_table[table] = read_table(spark, folder, table)
    if not dfs_by_table:
        raise FileNotFoundError(f"{folder} holds none of {', '.join(tables)}")
    return dfs_by_table


def validate_input_schemas(
    spark: SparkSession, folder: str, *tables: str, exact: bool = False
) -> None:
    """Raise if a declared column is missing or has the wrong type. ``exact`` also rejects extras.

    Spark would otherwise read a missing Parquet column as nulls. CSV headers are validated on read.
    """

    def validate_table(table: str) -> None:
        path = f"{folder}/{table}.parquet"
        expected_schema = get_schema(table)
        if files.exists(spark, path):
            actual_schema = spark.read.parquet(path).schema
            fields_to_check = [
                field
                for field in actual_schema
                if exact or field.name in expected_schema.names
            ]
            check_schema(StructType(fields_to_check), expected_schema, table)

    run_concurrently(spark, *(partial(validate_table, table) for table in tables))
