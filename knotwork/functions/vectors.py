"""Column expressions for vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(vector: str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.expr(_length(vector))


def l2_normalize(vector: str, shortest: float | str) -> Column:
    """Scale the vector to unit length, or return null if its norm is below the expression ``shortest``."""
    normalized_expr = f"if(norm < {shortest}, NULL, transform({vector}, x -> x / norm))"
    # The single-element array binds the norm to a lambda variable, so it is computed once per row.
    return F.expr(f"transform(array({_length(vector)}), norm -> {normalized_expr})[0]")


def is_normalizable(vector: str) -> Column:
    """Return whether cosine similarity is defined: all elements are finite and at least one is nonzero."""
    all_finite = f"forall({vector}, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return F.expr(f"coalesce({all_finite} AND exists({vector}, x -> x != 0), false)")


def _length(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (squares, x) -> squares + double(x) * x))"
