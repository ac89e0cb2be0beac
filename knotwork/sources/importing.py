"""Import job that converts CSV exports from external systems into input tables for other jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from knotwork.runtime import snapshot_scope
from knotwork.sources.csv import read_csv, read_header
from knotwork.sources.schemas import SchemaMismatchError, get_schema
from knotwork.sources.store import Store

# Ordering columns for last-write-wins deduplication.
ORDER_COLUMNS = ("line_no", "write_seq")

HeaderMapping = Mapping[str, str | None]


def import_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    mapping: Mapping[str, HeaderMapping],
    multiline: bool = True,
) -> Store:
    """Import CSV files with custom headers as input tables for the other jobs.

    For each table, ``mapping`` maps every CSV header to a target column, or to null to drop it:
    ``{"stations": {"id": "station_id", "name": "station_name", "remark": null}}``. A table is read
    from ``<input_dir>/<table>.csv``, a file or a directory of files with the same header. Headers
    that do not match the mapping, ignoring case, are rejected. Unmapped columns are null, except
    ``line_no`` and ``write_seq``, which get 1-based row numbers by file name and then position.

    Each table in ``output_dir`` is fully overwritten, and the directory can be used as another
    job's input. ``multiline=False`` saves a pass, but quoted fields must not contain line breaks.
    """
    store = Store(spark, output_dir)
    with snapshot_scope(spark):
        tables = {
            table: _read_mapped_csv(
                spark,
                f"{input_dir}/{table}.csv",
                get_schema(table),
                header_map,
                multiline,
            )
            for table, header_map in mapping.items()
        }
        store.write_all(**tables)
    store.prune()
    return store


def _read_mapped_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header_map: HeaderMapping,
    multiline: bool,
) -> DataFrame:
    header_to_col = {header.lower(): column for header, column in header_map.items()}
    headers = [header.lower() for header in read_header(spark, path) or header_map]
    if sorted(headers) != sorted(header_to_col):
        raise SchemaMismatchError(
            f"{path} has the headers {headers}, but the mapping {list(header_to_col)}"
        )
    col_to_header = {
        column: header for header, column in header_to_col.items() if column
    }
    if col_to_header.keys() - set(schema.names) or len(col_to_header) < sum(
        map(bool, header_to_col.values())
    ):
        raise SchemaMismatchError(
            f"Each header of {path} needs a column of its own of {schema.names}"
        )

    dtypes = {
        header: schema[column].dataType for column, header in col_to_header.items()
    }
    csv_schema = StructType(
        [StructField(header, dtypes.get(header, StringType())) for header in headers]
    )
    missing_fields = [field for field in schema if field.name not in col_to_header]
    order_col = next(
        (field.name for field in missing_fields if field.name in ORDER_COLUMNS), None
    )
    parsed = read_csv(spark, path, csv_schema, multiline=multiline, number_as=order_col)
    renamed = parsed.toDF(
        *(header_to_col[header] or "_left_out" for header in headers),
        *filter(None, [order_col]),
    )
    null_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in missing_fields
        if f.name != order_col
    }
    return renamed.select(
        *(null_cols.get(name, F.col(name)).alias(name) for name in schema.names)
    )
