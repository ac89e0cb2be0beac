"""Idempotent merges whose result does not depend on row order or batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join

_STORED_MARKER = "_stored"


def find_new_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    narrowed: bool = False,
) -> DataFrame:
    """Return the rows to insert: one incoming row for each key that is not yet stored.

    ``keys`` defaults to all columns. Nulls compare equal, and so do NaNs. The stored table is first
    semi-joined to the incoming keys, so that a small batch scans it without shuffling it. Set
    ``narrowed`` if a lookup has already filtered it. A single aggregation over both tables then
    removes duplicate and stored keys together, reading and shuffling ``incoming_df`` only once.
    """
    keys = list(keys or incoming_df.columns)
    if narrowed:
        combined_df = union_all(
            [
                incoming_df,
                stored_df.select(keys).withColumn(_STORED_MARKER, F.lit(True)),
            ]
        )
        agg_exprs = [
            F.expr(f"first(`{c}`) AS `{c}`")
            for c in incoming_df.columns
            if c not in keys
        ]
        merged_df = combined_df.groupBy(keys).agg(
            F.max(_STORED_MARKER).alias(_STORED_MARKER), *agg_exprs
        )
        return merged_df.filter(f"{_STORED_MARKER} IS NULL").select(incoming_df.columns)
    deduplicated_df = incoming_df.dropDuplicates(keys)
    existing_keys_df = skew_join(
        stored_df.select(keys), deduplicated_df.select(keys), keys, "left_semi"
    )
    return skew_join(deduplicated_df, existing_keys_df, keys, "left_anti")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the record with the highest ``sequence_col`` per key, preserving its null values."""
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [
        F.expr(f"max_by(`{name}`, `{sequence_col}`) AS `{name}`") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
