"""Query that runs the algorithm job on the payment and transit tables in ``data_dir``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.frames import union_all
from knotwork.operators.projection import construct_graph
from knotwork.plans.graphs.running import run_algorithm
from knotwork.plans.payments.model import TRANSFER, USER, read_graph
from knotwork.runtime import run_concurrently
from knotwork.sources.store import Store
from knotwork.sources.tables import read_tables


def graph_run_algorithm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two graphs, write components and PageRank as node properties, and read the nodes back.

    The algorithms run on the users and transfers of the payment graph, and on the full transit
    graph.
    """
    store = Store.scratch(spark)
    payments = read_graph(spark, data_dir)
    stations, links = read_tables(spark, data_dir, "stations", "station_links")
    transit_edges = links.withColumnsRenamed(
        {"source_node_id": "src", "target_node_id": "dst", "relationship_type": "type"}
    )
    transit = Graph(stations.selectExpr("station_id AS id").distinct(), transit_edges)

    def analyze_graph(
        name: str, graph: Graph, fragmented: bool, **filters: Any
    ) -> DataFrame:
        store.save_graph(name, construct_graph(graph.nodes, graph.edges, stored=True))
        scc_settings = {"fragmented": fragmented}
        run_algorithm(store, name, "weak-components", "wcc", **filters)
        run_algorithm(
            store, name, "strong-components", "scc", settings=scc_settings, **filters
        )
        run_algorithm(store, name, "pagerank", "pagerank", **filters)
        saved_graph = store.load_graph(name)
        out_degrees = (
            saved_graph.edges.groupBy("src").count().toDF("id", "stored_out_edges")
        )
        nodes = saved_graph.with_results(out_degrees).nodes.fillna(
            0, ["stored_out_edges"]
        )
        key_columns = F.lit(name).alias("graph_name"), F.col("id").alias("node_id")
        return nodes.select(*key_columns, "wcc", "scc", "pagerank", "stored_out_edges")

    results = run_concurrently(
        spark,
        lambda: analyze_graph(
            "payments", payments, False, labels=[USER], types=[TRANSFER]
        ),
        lambda: analyze_graph("transit", transit, True),
    )
    return union_all(results)
