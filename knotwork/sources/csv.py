"""Read CSV files with a header as raw strings or typed rows.

Quoting follows RFC 4180, and each line may end in LF or CRLF. Headers are validated against the
expected columns, ignoring case, and a mismatch fails the read. Large files are read in parallel
even if quoted fields contain line breaks (see ``records``). This costs up to two extra passes,
which ``multiline=False`` skips for files without embedded line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from knotwork.operators.numbering import number_rows
from knotwork.runtime import materialize
from knotwork.sources.records import OPEN_FIELD, ORDER, read_records
from knotwork.sources.schemas import SchemaMismatchError

MALFORMED_COLUMN = "malformed_record"

_FIELD_PATTERN = rf'\G({OPEN_FIELD}" *+|(?!")[^,]*+),'
_UNQUOTE_EXPR = (
    """if(startswith(raw, '"'), replace(substring(raw, 2, length(rtrim(raw)) - 2), '""', '"'), """
    "raw)"
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?"
# Value patterns for the inferable types, narrowest first. Integers with leading zeros or more
# digits than the type can represent are not inferred as numeric, so no digits are lost.
_TYPE_PATTERNS = {
    "bigint": r"-?(0|[1-9]\d*)",
    "double": r"-?(?!\d{16,}$)((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][-+]?\d+)?|NaN|-?Infinity",
    "boolean": "(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}({_TIME_PATTERN})?",
    "timestamp_ltz": rf"{_DATE_PATTERN}{_TIME_PATTERN}(Z|[-+]\d\d:\d\d)",
}
_TYPE_BITS = {dtype: 1 << i for i, dtype in enumerate(_TYPE_PATTERNS)}
_MAX_EXACT_DIGITS = 15


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file, or an empty list if the files are empty."""
    return spark.read.csv(path, header=True, escape='"', multiLine=True).columns


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str], *, multiline: bool = True
) -> DataFrame:
    """Read every field as a string, for loaders that quarantine invalid rows.

    ``malformed_record`` holds the raw record if it has the wrong number of fields or an
    improperly terminated quoted field.
    """
    text_cols = (_get_field_text(i).alias(name) for i, name in enumerate(columns))
    malformed = F.expr(f"if(sound, NULL, record) AS {MALFORMED_COLUMN}")
    return _split_fields(read_records(spark, path, multiline), columns).select(
        *text_cols, malformed
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    number_as: str | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Read typed rows, failing on a malformed record or value instead of returning null.

    Strings are preserved verbatim, other values are trimmed, and empty fields become null. Types
    are inferred if ``schema`` is omitted. ``number_as`` names a trailing column of 1-based row
    numbers, ordered by file name and then position in the file. This provides the ordering for
    last-write-wins deduplication when the input has no sequence column. See :func:`infer_schema`
    for ``records``.
    """
    records = read_records(spark, path, multiline) if records is None else records
    schema = schema or infer_schema(spark, path, records=records)
    error_expr = (
        "raise_error(concat('Malformed record in ', file, ': ', left(record, 200)))"
    )
    records = _split_fields(records, schema.names).filter(
        f"if(sound, true, {error_expr})"
    )
    typed_cols = [
        _cast_strict(_get_field_text(i), field) for i, field in enumerate(schema)
    ]
    if number_as is None:
        return records.select(typed_cols)
    rows = materialize(records.select(F.struct(*typed_cols).alias("row"), *ORDER))
    return number_rows(rows, ORDER, "number", 1).select(
        "row.*", F.col("number").alias(number_as)
    )


def infer_schema(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    multiline: bool = True,
    records: DataFrame | None = None,
) -> StructType:
    """Infer the narrowest compatible type for each column not declared in ``column_types``.

    To read the files afterwards, pass the same ``records`` (from ``read_records`` on ``path``) to
    both calls, so that the scan for record boundaries runs only once.
    """
    names = read_header(spark, path)
    column_types = {name.lower(): dtype for name, dtype in (column_types or {}).items()}
    if names and (unknown := column_types.keys() - {name.lower() for name in names}):
        raise SchemaMismatchError(
            f"{path} has the headers {names}, and none of {sorted(unknown)}"
        )

    if untyped_indices := [
        i for i, name in enumerate(names) if name.lower() not in column_types
    ]:
        values = F.posexplode(
            F.array(*(F.trim(F.get("texts", i)) for i in untyped_indices))
        )
        records = read_records(spark, path, multiline) if records is None else records
        cells = _split_fields(records, names).select(values).filter("col != ''")
        type_masks = dict(
            cells.groupBy("pos")
            .agg(F.bit_and(_compatible_type_mask(F.col("col"))))
            .collect()
        )
        for pos, col_index in enumerate(untyped_indices):
            candidates = (
                dtype
                for dtype, bit in _TYPE_BITS.items()
                if type_masks.get(pos, 0) & bit
            )
            column_types[names[col_index].lower()] = next(candidates, "string")
    return StructType(
        [StructField(n, DataType.fromDDL(column_types[n.lower()])) for n in names]
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return the ``_TYPE_BITS`` mask of compatible types, derived from the narrowest match."""

    def matches_type(dtype: str) -> Column:
        return (
            value.rlike(f"^(?:{_TYPE_PATTERNS[dtype]})\\z")
            & value.try_cast(dtype).isNotNull()
        )

    double_bit = F.when(
        (F.length(value) <= _MAX_EXACT_DIGITS) | matches_type("double"),
        _TYPE_BITS["double"],
    )
    wider_bits = {
        "bigint": double_bit.otherwise(0),
        "date": _TYPE_BITS["timestamp_ntz"],
    }
    masks = (
        F.when(matches_type(dtype), wider_bits.get(dtype, 0) + bit)
        for dtype, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*masks, F.lit(0))


def _split_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """Validate and drop headers; add field values (``texts``) and a validity flag (``sound``)."""
    has_quotes = F.col("record").contains('"')
    matches = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    fields = F.when(has_quotes, matches).otherwise(F.split("record", ","))
    unquoted = F.when(has_quotes, F.expr(f"transform(fields, raw -> {_UNQUOTE_EXPR})"))
    # Wrap each expression in a generator so it is evaluated once, not inlined into every filter.
    parsed = records.withColumn("fields", F.explode(F.array(fields)))
    parsed = parsed.withColumn(
        "texts", F.explode(F.array(unquoted.otherwise(F.col("fields"))))
    )
    is_valid = F.expr(
        f"size(fields) = {len(names)} AND array_join(fields, ',') = record"
    )
    actual_names = F.array(
        *(F.lower(F.trim(_get_field_text(i))) for i in range(len(names)))
    )
    header_matches = is_valid & (
        actual_names == F.array(*(F.lower(F.trim(F.lit(name))) for name in names))
    )
    error_msg = F.concat(
        F.lit(f"The CSV header does not conform to {names} in "), "file"
    )
    is_data_row = (
        F.when(~F.col("header"), True)
        .when(header_matches, False)
        .otherwise(F.raise_error(error_msg))
    )
    return parsed.filter(is_data_row).withColumn("sound", is_valid)


def _get_field_text(index: int) -> Column:
    text = F.get("texts", index)
    return F.when(text != "", text)


def _cast_strict(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text.alias(field.name)
    error_prefix = F.lit(f"Not a {field.dataType.simpleString()} in `{field.name}`: ")
    parsed = F.trim(text).try_cast(field.dataType)
    validated = F.coalesce(parsed, F.raise_error(F.concat(error_prefix, text)))
    return F.when(F.trim(text) != "", validated).alias(field.name)
