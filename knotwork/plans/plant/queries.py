"""Plant queries, each computed from the input files in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.components import weak_components
from knotwork.algorithms.dominators import compute_dominators
from knotwork.algorithms.loops import find_feedback_edges
from knotwork.algorithms.pagerank import pagerank
from knotwork.algorithms.reach import betweenness, downstream_reach
from knotwork.algorithms.strong_components import find_cycle_members, strong_components
from knotwork.graph import Graph
from knotwork.operators.frames import create_literal_df, union_all
from knotwork.operators.groups import with_ranked_list
from knotwork.operators.profile import profile_columns
from knotwork.operators.projection import symmetrize_edges, with_endpoint_flags
from knotwork.plans.plant import job, loading, model, roles, structure
from knotwork.plans.plant.loading import PlantGraphStore
from knotwork.plans.plant.model import FEEDS_INTO, LOGS, MACHINE, SENSOR
from knotwork.runtime import materialize, run_concurrently
from knotwork.sources.store import NODES_TABLE, ChangeSet, Store
from knotwork.sources.tables import read_table, read_tables

_NODE_KEY = ("label AS node_label", "number AS node_id")


def plant_graph_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plant graph twice and return the load report with the rows added by the rerun."""
    output_dir = Store.scratch(spark).root
    first_report, second_report = (
        materialize(
            loading.load_plant_graph(spark, data_dir, output_dir).read("load_report")
        )
        for _ in range(2)
    )
    initial_counts = first_report.selectExpr(
        "element_kind", "stored_count AS stored_before"
    )
    return second_report.join(initial_counts, "element_kind").selectExpr(
        *second_report.columns, "stored_count - stored_before AS added_by_replay"
    )


def plant_tables_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the four relational tables twice and profile every stored column."""
    store = Store.scratch(spark)
    for _ in range(2):
        loading.reload_plant_tables(spark, data_dir, store.root)
    return union_all(
        profile_columns(store.read(loading.PLANT_TABLES_DATASET, table)).selectExpr(
            f"'{table}' table_name", "*"
        )
        for table in loading.INPUT_TABLES
    )


def plant_merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the machine and sensor records twice and return the stored nodes."""
    machines, sensors = read_tables(spark, data_dir, "machines", "sensors")
    store, report_rows = Store.scratch(spark), []
    graph_store = PlantGraphStore(store)
    records_by_label = {
        MACHINE: loading.build_machine_records(machines),
        SENSOR: loading.build_sensor_records(sensors),
    }
    for merge_no, (label, records) in enumerate(
        2 * list(records_by_label.items()), start=1
    ):
        report_rows.append(
            (
                merge_no,
                label,
                graph_store.commit(graph_store.merge_nodes(records))[NODES_TABLE],
            )
        )
    report = create_literal_df(
        spark, report_rows, "merge_no INT, node_label STRING, created BIGINT"
    )
    store.write("merge_report", report)
    stored_nodes = store.read(graph_store.name, NODES_TABLE)
    return stored_nodes.selectExpr(*_NODE_KEY, *model.MACHINE_PROPERTIES, "sensor_type")


def plant_upsert_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed records in two interleaved batches and return the stored edges."""
    machines, feeds = read_tables(spark, data_dir, "machines", "machine_feeds")
    graph_store = PlantGraphStore(Store.scratch(spark))
    machine_ids = model.get_machine_numbers(machines)
    in_first_batch = F.xxhash64("write_seq") < 0
    for batch in (feeds.filter(in_first_batch), feeds.filter(~in_first_batch)):
        rejected = ChangeSet(
            append={
                loading.REJECTED_FEEDS_TABLE: loading.find_rejected_feeds(
                    batch, machine_ids
                )
            }
        )
        graph_store.commit(graph_store.upsert_feeds(batch, machine_ids) | rejected)
    return graph_store.feeds()


def plant_merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings twice and return the stored edges.

    Each edge is flagged with whether its endpoints appear in the sensor and machine tables.
    """
    machines, sensors, logs = read_tables(
        spark, data_dir, "machines", "sensors", "sensor_logs"
    )
    graph_store = PlantGraphStore(Store.scratch(spark))
    node_records = loading.build_machine_records(machines).unionByName(
        loading.build_sensor_records(sensors)
    )
    rejected = ChangeSet(
        replace={loading.REJECTED_READINGS_TABLE: loading.find_rejected_readings(logs)}
    )
    graph_store.commit(graph_store.merge_nodes(node_records) | rejected)
    for _ in range(2):
        graph_store.commit(graph_store.merge_readings(logs))
    edges = graph_store.readings().toDF("src", "dst", *model.READING_PROPERTIES)
    flagged_edges = with_endpoint_flags(
        edges, graph_store.listed(SENSOR), graph_store.listed(MACHINE)
    )
    return flagged_edges.toDF(*model.READING_COLUMNS, "sensor_listed", "machine_listed")


def plant_full_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the graph of all feeds and readings and return each node's degree by edge type."""
    store = Store.scratch(spark)
    projection = model.build_full_workflow(
        *read_tables(spark, data_dir, *model.WORKFLOW_TABLES)
    )
    saved_graph = store.save_graph(job.PROJECTION, projection)
    store.write("projection_size", store.graph_size(job.PROJECTION))
    endpoints = saved_graph.edges.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)", "type"
    )
    degrees = endpoints.groupBy("id").agg(
        F.expr(f"count_if(type = '{FEEDS_INTO}' AND NOT leaves) AS feeds_in"),
        F.expr(f"count_if(type = '{FEEDS_INTO}' AND leaves) AS feeds_out"),
        F.expr(f"count_if(type = '{LOGS}') AS log_edges"),
    )
    return saved_graph.nodes.join(degrees, "id").selectExpr(
        *_NODE_KEY, *degrees.columns[1:]
    )


def plant_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plant risk job and return each machine's stored results."""
    store = job.assess_plant_risk(spark, data_dir, Store.scratch(spark).root)
    machines = (
        store.load_graph(loading.GRAPH).labelled(MACHINE).dropDuplicates(["number"])
    )
    return machines.selectExpr("number AS machine_id", *model.RESULT_COLUMN_TYPES)


def plant_graph_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk job on machines and feeds, then again after loading sensors and readings."""
    output_dir = Store.scratch(spark).root
    dedup_key = ["number", *model.MACHINE_PROPERTIES]

    def run_risk_job(*tables: str) -> DataFrame:
        store = job.assess_plant_risk(spark, data_dir, output_dir, tables=tables)
        return (
            store.load_graph(loading.GRAPH).labelled(MACHINE).dropDuplicates(dedup_key)
        )

    first_run = run_risk_job("machines", "machine_feeds").select(
        "number", "wcc", "pagerank"
    )
    first_run = materialize(
        first_run.distinct().toDF("number", "first_wcc", "first_pagerank")
    )
    both_runs = run_risk_job("sensors", "sensor_logs").join(first_run, "number", "left")
    result_columns = *first_run.columns[1:], "wcc", "scc", "pagerank"
    return both_runs.selectExpr(
        "number AS machine_id", *model.MACHINE_PROPERTIES, *result_columns
    )


def plant_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine counts of the five largest subsystems (weakly connected components)."""
    return structure.get_largest_subsystems(
        structure.find_subsystems(_read_workflow_graph(spark, data_dir))
    )


def plant_machine_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed machine's weakly and strongly connected component, sorted.

    Components are computed over the production flow only.
    """
    flow = _read_flow_graph(spark, data_dir)
    wcc_df, scc_df = run_concurrently(
        spark,
        lambda: weak_components(flow).toDF("machine_id", "wcc"),
        lambda: strong_components(flow, fragmented=True).toDF("machine_id", "scc"),
    )
    return materialize(wcc_df.join(scc_df, "machine_id")).orderBy(
        "wcc", "scc", "machine_id"
    )


def plant_subsystem_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subsystem's size, sensor coverage and number of machines in loops."""
    graph = _read_workflow_graph(spark, data_dir)
    subsystem_members, loop_members = run_concurrently(
        spark,
        lambda: structure.find_subsystems(graph),
        lambda: structure.find_loop_members(graph),
    )
    return structure.summarize_sensor_coverage(graph, subsystem_members, loop_members)


def plant_rework_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines that belong to a rework or recycling loop."""
    loop_members = find_cycle_members(
        _read_flow_graph(spark, data_dir).edges, fragmented=True
    )
    return loop_members.toDF("machine_id", "scc", "loop_size")


def plant_loop_breaking_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds inside rework loops, flagging the feedback edges.

    Removing the flagged feeds breaks every loop without cutting off any machine's supply.
    """
    flagged_edges = find_feedback_edges(_read_flow_graph(spark, data_dir).edges)
    return flagged_edges.toDF("src_machine_id", "dst_machine_id", "scc", "is_cut")


def plant_flow_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's betweenness centrality in the production flow."""
    flow = _read_flow_graph(spark, data_dir)
    scores = flow.with_results(betweenness(flow.edges)).nodes.fillna(0.0)
    return scores.withColumnRenamed("id", "machine_id")


def plant_single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use dominators to count, per machine, the machines that would lose supply if it alone failed.

    Supply starts at the machines with no incoming feed, including isolated machines.
    """
    flow = _read_flow_graph(spark, data_dir)
    isolated_defaults = {"reached": True, "dominated": 0, "dominators": 0}
    machines = flow.with_results(compute_dominators(flow.edges)).nodes.fillna(
        isolated_defaults
    )
    count_columns = "halted_count", "dependency_count"
    return machines.toDF(
        "machine_id", "is_supplied", *count_columns, "nearest_dependency_id"
    )


def plant_critical_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most critical machines by PageRank."""
    return structure.get_most_critical_machines(
        structure.compute_criticality(_read_workflow_graph(spark, data_dir))
    )


def plant_monitoring_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's criticality, risk level, sensor count and latest reading time."""
    machines, logs = read_tables(spark, data_dir, "machines", "sensor_logs")
    return structure.build_watchlist(
        machines,
        logs,
        structure.compute_criticality(_read_workflow_graph(spark, data_dir)),
    )


def plant_throughput_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's PageRank, with feeds weighted by their current throughput."""
    return pagerank(_read_flow_graph(spark, data_dir), weight="throughput_rate").toDF(
        "machine_id", "score"
    )


def plant_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's direct and total downstream machine counts and maximum hop distance."""
    flow = _read_flow_graph(spark, data_dir)
    reach = flow.with_results(downstream_reach(flow.edges)).nodes.fillna(0)
    return reach.toDF("machine_id", "direct_count", "downstream_count", "max_hops")


def plant_interchangeable_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machines with identical suppliers and consumers, as candidates for load balancing."""
    return structure.find_interchangeable_machines(
        _read_flow_graph(spark, data_dir).edges
    )


def plant_closest_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten node pairs with the most similar workflow embeddings."""
    return roles.find_most_similar_pairs(
        roles.find_similar_nodes(
            roles.compute_embeddings(_read_workflow_graph(spark, data_dir))
        )
    )


def plant_machine_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's five nearest neighbours by embedding, and save the top ten pairs."""
    embeddings = roles.compute_embeddings(_read_workflow_graph(spark, data_dir))
    store = Store.scratch(spark)
    similar_nodes = store.write("twins", roles.find_similar_nodes(embeddings))
    store.write("closest_pairs", roles.find_most_similar_pairs(similar_nodes))
    return with_ranked_list(embeddings, similar_nodes, "peers").selectExpr(
        *_NODE_KEY,
        "embedding",
        "peers.dst_label AS peer_labels",
        "peers.dst_number AS peer_ids",
        "peers.similarity AS similarities",
    )


def plant_backup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's backup candidate: the most similar machine of the same type."""
    embeddings = roles.compute_embeddings(_read_workflow_graph(spark, data_dir))
    return roles.find_backup_machines(
        read_table(spark, data_dir, "machines"), embeddings
    )


def plant_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the machines into eight groups with similar workflow roles."""
    return roles.cluster_machine_roles(
        roles.compute_embeddings(_read_workflow_graph(spark, data_dir))
    )


def plant_unusual_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's anomaly score, based on its workflow embedding."""
    return roles.compute_anomaly_scores(
        roles.compute_embeddings(_read_workflow_graph(spark, data_dir))
    )


def _read_flow_graph(spark: SparkSession, data_dir: str) -> Graph:
    machines, feeds = read_tables(spark, data_dir, "machines", "machine_feeds")
    machine_ids = model.get_machine_numbers(machines)
    return Graph(machine_ids, model.build_production_flow(feeds, machine_ids))


def _read_workflow_graph(spark: SparkSession, data_dir: str) -> Graph:
    return model.workflow(*read_tables(spark, data_dir, *model.WORKFLOW_TABLES))
