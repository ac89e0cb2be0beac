"""Property-graph analytics on Spark DataFrames."""

from knotwork.graph import Graph
from knotwork.sources.store import Store

__all__ = ["Graph", "Store"]
