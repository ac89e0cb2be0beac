"""Idempotent loading of plant input batches into a store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.times import parse_iso_instant
from knotwork.graph import Graph
from knotwork.operators.frames import create_literal_df, union_all
from knotwork.operators.merge import find_new_rows
from knotwork.operators.numbering import merge_id_spaces
from knotwork.operators.profile import find_rejected_edges
from knotwork.plans.plant import model
from knotwork.plans.plant.model import FEEDS_INTO, LOGS, MACHINE, SENSOR
from knotwork.runtime import materialize, run_concurrently, snapshot_scope
from knotwork.sources.csv import MALFORMED_COLUMN, read_csv_text
from knotwork.sources.layout import Layout
from knotwork.sources.store import NODES_TABLE, ChangeSet, Store
from knotwork.sources.tables import (
    validate_input_schemas,
    empty_table,
    read_existing_tables,
    read_table,
)

INPUT_TABLES = ("machines", "sensors", "machine_feeds", "sensor_logs")

GRAPH = "plant"
FEED_EDGES = "edges_feeds"
READING_EDGES = "edges_readings"
STREAMED_EDGES = "edges_streamed_readings"
REJECTED_FEEDS_TABLE = "rejected_feeds"
REJECTED_READINGS_TABLE = "rejected_readings"

PLANT_TABLES_DATASET = "plant_tables"
READINGS_DATASET = "readings"
VALID_TABLE = "valid"
QUARANTINE_TABLE = "quarantine"

_NODE_PROPERTIES = (*model.MACHINE_PROPERTIES, "sensor_type")
_MAX_FOLDERS = 16
_NODE_ID_EXPR = "struct(label, number) AS id"
# Partition by month: even a large batch spans few months, so a merge skips the other partitions.
_MONTH_EXPR = "regexp_extract(ts, '^[0-9]{4}-(0[1-9]|1[0-2])', 0)"
_LAYOUTS = {
    NODES_TABLE: Layout(lookup_key=["id"], partition="id.label"),
    FEED_EDGES: Layout(unique_key=["src", "dst"], sequence="write_seq"),
    READING_EDGES: Layout(lookup_key=["src", "ts"], partition=_MONTH_EXPR),
    STREAMED_EDGES: Layout(lookup_key=["src", "ts"], partition=_MONTH_EXPR),
}


@dataclass(frozen=True)
class PlantGraphStore:
    """Reads a stored plant graph and builds the change sets that merge a batch into it.

    A node's ``id`` is its label and number. Records with the same id but different properties are
    stored as separate rows. Merges are append-only and read only stored rows that could match.
    """

    store: Store
    name: str = GRAPH

    def merge_nodes(self, records: DataFrame) -> ChangeSet:
        """Insert the node records that are not already stored with the same id and properties."""
        new_nodes = find_new_rows(
            records,
            self._like(NODES_TABLE, records),
            ["id", *_NODE_PROPERTIES, "listed"],
        )
        return ChangeSet(append={NODES_TABLE: new_nodes}, layouts=_LAYOUTS)

    def upsert_feeds(self, feeds: DataFrame, machine_numbers: DataFrame) -> ChangeSet:
        """Upsert the feed edges between known machines, keeping the latest write per pair."""
        endpoint_exprs = _endpoint_expr(MACHINE, "src", "src"), _endpoint_expr(
            MACHINE, "dst", "dst"
        )
        latest_feeds = model.build_production_flow(feeds, machine_numbers)
        edges = latest_feeds.selectExpr(
            *endpoint_exprs, f"'{FEEDS_INTO}' AS type", "throughput_rate", "write_seq"
        )
        return ChangeSet(append={FEED_EDGES: edges}, layouts=_LAYOUTS)

    def merge_readings(self, logs: DataFrame) -> ChangeSet:
        """Insert new complete readings and a placeholder node for each unknown endpoint."""
        edges = _build_reading_edges(logs)
        new_edges = self._new_readings(edges, doubtful=edges)
        new_nodes = self._new_ends(edges)
        return ChangeSet(
            append={READING_EDGES: new_edges, NODES_TABLE: new_nodes}, layouts=_LAYOUTS
        )

    def merge_streamed_readings(self, logs: DataFrame) -> ChangeSet:
        """Like ``merge_readings``, for a stream that has already deduplicated its ``recent`` rows.

        Streamed readings go to a separate table, which ``recent`` rows need not be checked against.
        A ``postdated`` reading will count as recent later without the stream having tracked it for
        deduplication, so it goes to the main readings table instead.
        """
        current_logs = logs.filter("NOT postdated")
        postdated_edges = _build_reading_edges(logs.filter("postdated"))
        late_edges = _build_reading_edges(current_logs.filter("NOT recent"))
        appends = {
            STREAMED_EDGES: self._new_readings(
                _build_reading_edges(current_logs), late_edges
            )
        }
        if not postdated_edges.isEmpty():
            appends[READING_EDGES] = self._new_readings(
                postdated_edges, doubtful=postdated_edges
            )
        appends[NODES_TABLE] = self._new_ends(_build_reading_edges(logs))
        return ChangeSet(append=appends, layouts=_LAYOUTS)

    def with_results(self, results: DataFrame) -> ChangeSet:
        """Overwrite the ``RESULT_COLUMN_TYPES`` columns present in ``results`` on all nodes.

        Rows are joined on label and number; unmatched nodes get nulls.
        """
        nodes = self.store.read(self.name, NODES_TABLE)
        updates = results.selectExpr(
            _NODE_ID_EXPR,
            *(c for c in model.RESULT_COLUMN_TYPES if c in results.columns),
        )
        updated_nodes = nodes.drop(*updates.columns[1:]).join(updates, "id", "left")
        return ChangeSet(replace={NODES_TABLE: updated_nodes.select(nodes.columns)})

    def commit(self, changes: ChangeSet) -> dict[str, int]:
        """Apply ``changes`` atomically and return the number of rows written to each table."""
        return self.store.commit(self.name, changes)

    def listed(self, label: str) -> DataFrame:
        """Return the node numbers for ``label`` as ``id``, excluding placeholder nodes."""
        nodes = self.store.read(self.name, NODES_TABLE).filter(
            f"listed AND label = '{label}'"
        )
        return nodes.selectExpr("number AS id").distinct()

    def feeds(self) -> DataFrame:
        """Return the stored feed edges with the input column names."""
        return self.store.read(self.name, FEED_EDGES).selectExpr(
            "src.number AS src_machine_id",
            "dst.number AS dst_machine_id",
            "throughput_rate",
            "write_seq AS last_write_seq",
        )

    def readings(self) -> DataFrame:
        """Return the stored readings with the input column names."""
        endpoint_exprs = "src.number AS src_sensor_id", "dst.number AS dst_machine_id"
        reading_edges = self.store.load_graph(self.name).typed(LOGS)
        return reading_edges.selectExpr(*endpoint_exprs, *model.READING_PROPERTIES)

    def workflow(self) -> Graph:
        """Return all stored edges and their endpoint nodes, with numeric ids for analysis."""
        label_exprs = (
            f"{endpoint}.label AS {endpoint}_label" for endpoint in ("src", "dst")
        )
        number_exprs = (
            f"{endpoint}.number AS {endpoint}" for endpoint in ("src", "dst")
        )
        edges = self.store.load_graph(self.name).edges.selectExpr(
            *label_exprs, *number_exprs, "type"
        )
        return merge_id_spaces(edges, [MACHINE, SENSOR])

    def _new_readings(self, edges: DataFrame, doubtful: DataFrame) -> DataFrame:
        existing_dfs = self._like(READING_EDGES, edges), self._like(
            STREAMED_EDGES, doubtful
        )
        return find_new_rows(edges, union_all(existing_dfs), narrowed=True)

    def _new_ends(self, edges: DataFrame) -> DataFrame:
        # Materialize the endpoints: they are read several times and are far fewer than readings.
        endpoints = materialize(edges.selectExpr("inline(array(src, dst))").distinct())
        placeholder_nodes = _build_node_records(endpoints, listed=False)
        return find_new_rows(
            placeholder_nodes,
            self._like(NODES_TABLE, placeholder_nodes),
            ["id"],
            narrowed=True,
        )

    def _like(self, table: str, df: DataFrame) -> DataFrame:
        return self.store.find(
            self.name, table, df.select(_LAYOUTS[table].lookup_key), like=df
        )


def _endpoint_expr(label: str, number_col: str, alias: str) -> str:
    return f"struct('{label}' AS label, {number_col} AS number) AS {alias}"


def _build_reading_edges(logs: DataFrame) -> DataFrame:
    endpoint_exprs = _endpoint_expr(SENSOR, "src_sensor_id", "src"), _endpoint_expr(
        MACHINE, "dst_machine_id", "dst"
    )
    complete_df = logs.filter(model.IS_COMPLETE_READING)
    return complete_df.selectExpr(
        *endpoint_exprs, f"'{LOGS}' AS type", *model.READING_PROPERTIES
    )


def build_machine_records(machines: DataFrame) -> DataFrame:
    """Convert machine rows to node records."""
    keyed_df = machines.selectExpr("*", f"'{MACHINE}' AS label", "machine_id AS number")
    return _build_node_records(keyed_df, listed=True)


def build_sensor_records(sensors: DataFrame) -> DataFrame:
    """Convert sensor rows to node records."""
    keyed_df = sensors.selectExpr("*", f"'{SENSOR}' AS label", "sensor_id AS number")
    return _build_node_records(keyed_df, listed=True)


def find_rejected_feeds(feeds: DataFrame, machine_numbers: DataFrame) -> DataFrame:
    """Return the feed writes with a null or unknown endpoint, plus a ``reason`` column."""
    return find_rejected_edges(model.normalize_feed_writes(feeds), machine_numbers)


def find_rejected_readings(logs: DataFrame) -> DataFrame:
    """Return the incomplete readings, with a ``reason`` that names their null columns."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in model.READING_COLUMNS
    )
    reason_expr = f"concat('null in ', concat_ws(', ', {null_checks})) AS reason"
    return logs.filter(f"NOT ({model.IS_COMPLETE_READING})").selectExpr(
        "*", reason_expr
    )


def _build_node_records(df: DataFrame, listed: bool) -> DataFrame:
    property_exprs = [
        p if p in df.columns else f"string(NULL) AS {p}" for p in _NODE_PROPERTIES
    ]
    null_result_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in model.RESULT_COLUMN_TYPES.items()
    ]
    key_exprs = _NODE_ID_EXPR, "array(label) AS labels", *model.NODE_KEY
    return df.selectExpr(
        *key_exprs, *property_exprs, f"{listed} AS listed", *null_result_exprs
    )


def load_plant_graph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tables: Sequence[str] = INPUT_TABLES,
) -> Store:
    """Merge a batch of machines, sensors, feeds and readings into the stored plant graph.

    Writes the ``plant`` graph to ``output_dir``, along with the batch's rejected rows and their
    reasons, and a ``load_report`` with read, rejected and stored row counts. A machine referenced
    only by readings is not a valid feed endpoint; otherwise a rerun would accept more feeds.
    Only ``tables`` are read, and any missing from the batch are treated as empty.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, *tables)
    input_dfs = read_existing_tables(spark, input_dir, *tables)
    machines, sensors, feeds, logs = (
        input_dfs.get(t, empty_table(spark, t)) for t in INPUT_TABLES
    )
    plant = PlantGraphStore(store)
    plant.commit(
        plant.merge_nodes(
            build_machine_records(machines).unionByName(build_sensor_records(sensors))
        )
    )
    machine_numbers = plant.listed(MACHINE)
    rejected_tables = {
        REJECTED_FEEDS_TABLE: find_rejected_feeds(feeds, machine_numbers),
        REJECTED_READINGS_TABLE: find_rejected_readings(logs),
    }
    with snapshot_scope(spark):
        changes = plant.upsert_feeds(feeds, machine_numbers) | plant.merge_readings(
            logs
        )
        plant.commit(changes | ChangeSet(replace=rejected_tables))
    store.compact(GRAPH, _MAX_FOLDERS)
    batch = {MACHINE: machines, SENSOR: sensors, FEEDS_INTO: feeds, LOGS: logs}
    store.write("load_report", _build_load_report(store, batch))
    store.prune()
    return store


def _build_load_report(store: Store, batch: dict[str, DataFrame]) -> DataFrame:
    """Build the load report, taking edge counts from the commit to avoid scanning the readings."""
    nodes_by_label = store.read(GRAPH, NODES_TABLE).groupBy("label").count()
    count_tasks = [df.count for df in batch.values()]
    node_counts, *read_counts = run_concurrently(
        store.spark, nodes_by_label.collect, *count_tasks
    )
    table_counts = store.row_counts(GRAPH)
    stored_counts = dict(node_counts) | {
        FEEDS_INTO: table_counts[FEED_EDGES],
        LOGS: table_counts[READING_EDGES],
    }
    rejected_counts = {
        FEEDS_INTO: table_counts[REJECTED_FEEDS_TABLE],
        LOGS: table_counts[REJECTED_READINGS_TABLE],
    }
    report_rows = [
        (k, n, rejected_counts.get(k, 0), stored_counts.get(k, 0))
        for k, n in zip(batch, read_counts)
    ]
    counts_schema = "rows_read BIGINT, rows_rejected BIGINT, stored_count BIGINT"
    return create_literal_df(
        store.spark, report_rows, f"element_kind STRING, {counts_schema}"
    )


def reload_plant_tables(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Overwrite the plant's four relational tables with a new batch.

    All schemas are validated before anything is written, and the four tables in ``plant_tables``
    are replaced atomically. Rows are stored unmodified.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, *INPUT_TABLES, exact=True)
    batch = {table: read_table(spark, input_dir, table) for table in INPUT_TABLES}
    store.commit(PLANT_TABLES_DATASET, ChangeSet(replace=batch))
    store.prune()
    return store


def load_readings(
    spark: SparkSession, input_dir: str, output_dir: str, multiline: bool = True
) -> Store:
    """Parse sensor readings from a directory of raw CSV files and quarantine invalid rows.

    Writes the ``readings`` dataset to ``output_dir``. Its ``valid`` table holds rows where all five
    values parse; ``quarantine`` holds the rest, with any parsed values and the ``raw`` text. With
    ``multiline=False``, each line is a record, so an unclosed quote corrupts only its own line.
    """
    raw_df = read_csv_text(
        spark, input_dir, list(model.READING_COLUMNS), multiline=multiline
    )
    typed_cols = {
        "src_sensor_id": F.expr("try_cast(trim(src_sensor_id) AS BIGINT)"),
        "dst_machine_id": F.expr("try_cast(trim(dst_machine_id) AS BIGINT)"),
        "reading_type": F.expr("nullif(rtrim(reading_type), '')"),
        "reading_value": F.expr("try_cast(trim(reading_value) AS DOUBLE)"),
        "reading_time": parse_iso_instant("ts"),
    }
    is_valid = " AND ".join(
        [
            f"raw.{MALFORMED_COLUMN} IS NULL",
            *(f"{name} IS NOT NULL" for name in typed_cols),
        ]
    )
    parsed_df = raw_df.withColumns(typed_cols | {"raw": F.struct(*raw_df.columns)})
    store = Store(spark, output_dir)
    with snapshot_scope(spark):
        readings_df = materialize(
            parsed_df.selectExpr(*typed_cols, f"if({is_valid}, NULL, raw) AS raw")
        )
        valid_df = readings_df.filter("raw IS NULL").drop("raw")
        invalid_df = readings_df.filter("raw IS NOT NULL")
        store.commit(
            READINGS_DATASET,
            ChangeSet(replace={VALID_TABLE: valid_df, QUARANTINE_TABLE: invalid_df}),
        )
    store.prune()
    return store
