"""An immutable property graph backed by node and edge DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.labels import add_label, has_label


@dataclass(frozen=True)
class Graph:
    """A directed multigraph with labelled nodes and typed edges.

    ``nodes`` has an ``id`` and, for labelled graphs, a ``labels`` array. ``edges`` has ``src``,
    ``dst`` and, for typed graphs, a ``type``. Every other column is a property, so that scans
    read only the properties in use. Ids are never null and may be numbers, strings, or flat
    structs of those. Both endpoints of every edge must exist in ``nodes``;
    ``operators.projection.construct_graph`` drops dangling edges.
    """

    nodes: DataFrame
    edges: DataFrame

    def labelled(self, label: str) -> DataFrame:
        """Return the nodes that have ``label``."""
        return self.nodes.filter(has_label(label))

    def typed(self, *edge_types: str) -> DataFrame:
        """Return the edges whose type is in ``edge_types``."""
        return self.edges.filter(F.col("type").isin(*edge_types))

    def with_label(self, label: str, condition: Column) -> Graph:
        """Add ``label`` to the nodes matching ``condition``, preserving their other labels."""
        labels = F.when(condition, add_label(label)).otherwise(F.col("labels"))
        return Graph(self.nodes.withColumn("labels", labels), self.edges)

    def with_property(self, name: str, value: Column, condition: Column) -> Graph:
        """Set a property on the matching nodes. Others keep their value, or get null if it is new."""
        existing_value = F.col(name) if name in self.nodes.columns else F.lit(None)
        nodes = self.nodes.withColumn(
            name, F.when(condition, value).otherwise(existing_value)
        )
        return Graph(nodes, self.edges)

    def with_results(self, results: DataFrame) -> Graph:
        """Left join per-node results as properties, overwriting any with the same name.

        Nodes without a result get null, and results for unknown ids are ignored.
        """
        result_columns = [name for name in results.columns if name != "id"]
        return Graph(
            self.nodes.drop(*result_columns).join(results, "id", "left"), self.edges
        )
