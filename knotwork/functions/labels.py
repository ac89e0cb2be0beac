"""Column expressions for a node's ``labels`` array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_label(label: str, labels_col: str = "labels") -> Column:
    """Return whether a node has ``label``. The result is never null, so it is safe to negate."""
    return F.coalesce(F.array_contains(labels_col, label), F.lit(False))


def add_label(label: str, labels_col: str = "labels") -> Column:
    """Append ``label`` unless it is already present, leaving the existing labels unchanged."""
    appended = F.array_append(labels_col, label)
    return F.when(has_label(label, labels_col), F.col(labels_col)).otherwise(appended)


def label_set(labels_col: str = "labels") -> Column:
    """Return the distinct non-null labels, sorted by code point."""
    return F.sort_array(F.array_except(labels_col, F.array(F.lit(None))))
