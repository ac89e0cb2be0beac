"""Job that builds and saves a property graph from arbitrary CSV tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.operators.frames import create_literal_df, get_column_type, union_all
from knotwork.operators.projection import with_endpoint_flags
from knotwork.runtime import Snapshot, run_concurrently, snapshot, snapshot_scope
from knotwork.sources.csv import infer_schema, read_csv
from knotwork.sources.layout import get_edge_layout
from knotwork.sources.records import read_records
from knotwork.sources.schemas import SchemaMismatchError
from knotwork.sources.store import EDGES_TABLE, NODES_TABLE, ChangeSet, Store

REJECTED = "rejected"
REPORT = "build_report"

_RESERVED_COLUMNS = ("id", "labels", "src", "dst", "type")


@dataclass(frozen=True)
class NodeTable:
    """A CSV file or directory with one node per row, identified by ``label`` and key column ``id``.

    ``types`` overrides the inferred Spark types of selected columns, e.g. ``{"zip": "string"}``.
    """

    path: str
    label: str
    id: str
    types: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class EdgeTable:
    """A CSV file or directory with one edge per row, whose endpoint columns reference node keys."""

    path: str
    type: str
    source_label: str
    source: str
    target_label: str
    target: str
    types: Mapping[str, str] = field(default_factory=dict)


def build_graph(
    store: Store, name: str, nodes: Sequence[NodeTable], edges: Sequence[EdgeTable]
) -> DataFrame:
    """Build a graph from CSV tables with arbitrary headers, overwriting any graph called ``name``.

    A node id combines the label and key, so keys need not be unique across tables. All columns
    except edge endpoints become properties, with types inferred unless declared. A property whose
    name collides with a reserved column gets a trailing underscore, and one whose type differs
    between tables is cast to string. Nodes are deduplicated by key, keeping the first row when
    sorted by column values. Duplicate edges are preserved.

    Rows with a null or duplicate key, or a null or unknown endpoint, are written to the graph's
    ``rejected`` table. Returns the ``build_report`` table, which counts the rows read, stored and
    rejected.
    """
    labels = [table.label for table in nodes]
    endpoint_labels = {
        label for table in edges for label in (table.source_label, table.target_label)
    }
    if (
        not edges
        or len(set(labels)) < len(labels)
        or not endpoint_labels <= set(labels)
    ):
        raise ValueError(
            "A graph needs an edge table, and exactly one node table for each label"
        )
    spark = store.spark
    elements = [*labels, *(table.type for table in edges)]
    with snapshot_scope(spark):
        raw_dfs = run_concurrently(
            spark,
            *(partial(_read_csv_records, spark, table) for table in (*nodes, *edges)),
        )
        key_dfs = {
            t.label: df.select(_get_field(df, t, t.id)) for t, df in zip(nodes, raw_dfs)
        }
        id_builder = _NodeIdBuilder(
            {
                label: get_column_type(df.toDF("key"), "key")
                for label, df in key_dfs.items()
            }
        )
        node_tasks = (
            partial(_validate_nodes, t, df, id_builder) for t, df in zip(nodes, raw_dfs)
        )
        node_results = run_concurrently(spark, *node_tasks)
        valid_ids = union_all(
            result.frame.filter("reason IS NULL").select("id")
            for result in node_results
        )
        edge_inputs = zip(edges, raw_dfs[len(nodes) :])
        edge_results = run_concurrently(
            spark,
            *(
                partial(_validate_edges, *args, id_builder, valid_ids)
                for args in edge_inputs
            ),
        )

        rejected_dfs, report_rows = [], []
        for element, result in zip(elements, node_results + edge_results):
            rejected_df = result.frame.filter("reason IS NOT NULL").withColumn(
                "element", F.lit(element)
            )
            rejected_dfs.append(
                rejected_df.selectExpr(
                    "element", "reason", "to_json(row) row", "copies"
                )
            )
            total, stored = result.metrics["total"], result.metrics["stored"]
            report_rows.append((element, total, stored, total - stored))
        counts_ddl = "rows_read BIGINT, rows_stored BIGINT, rows_rejected BIGINT"
        tables = {
            NODES_TABLE: _union_valid_rows(
                node_results, "id", "array(id.label) AS labels"
            ),
            EDGES_TABLE: _union_valid_rows(edge_results, "src", "dst", "type"),
            REJECTED: union_all(rejected_dfs),
            REPORT: create_literal_df(
                spark, report_rows, f"element STRING, {counts_ddl}"
            ),
        }
        layouts = {EDGES_TABLE: get_edge_layout(tables[EDGES_TABLE])}
        store.commit(
            name, ChangeSet(replace=tables, layouts=layouts), keep_others=False
        )
    store.prune(name)
    return store.read(name, REPORT)


@dataclass(frozen=True)
class _NodeIdBuilder:
    """Builds ``(label, key)`` node ids, casting keys to string if labels differ in key type."""

    key_types: dict[str, str]

    def of(self, label: str, key: Column) -> Column:
        key_type = self.key_types[label]
        types_match = len(set(self.key_types.values())) == 1
        typed_key = key.try_cast(key_type).cast(key_type if types_match else "string")
        return F.struct(F.lit(label).alias("label"), typed_key.alias("key"))


def _read_csv_records(spark: SparkSession, table: NodeTable | EdgeTable) -> DataFrame:
    """Read each CSV record into a single struct column, ``row``.

    Edge endpoints are read as strings and cast to their node key types later. Every action on the
    result parses the files again, so each table is validated in a single pass.
    """
    key_columns = (
        [table.id] if isinstance(table, NodeTable) else [table.source, table.target]
    )
    endpoint_types = dict.fromkeys(
        key_columns if isinstance(table, EdgeTable) else [], "string"
    )
    records = read_records(spark, table.path)
    schema = infer_schema(
        spark, table.path, {**table.types, **endpoint_types}, records=records
    )
    if not schema.fields:
        column_types = (
            dict.fromkeys(key_columns, "string") | dict(table.types) | endpoint_types
        )
        schema = StructType.fromDDL(
            ", ".join(
                f"`{name}` {data_type}" for name, data_type in column_types.items()
            )
        )
    return read_csv(spark, table.path, schema, records=records).select(
        F.struct("*").alias("row")
    )


def _get_field(held: DataFrame, table: NodeTable | EdgeTable, name: str) -> Column:
    field_names = held.schema["row"].dataType.names
    if name.lower() not in map(str.lower, field_names):
        raise SchemaMismatchError(
            f"{table.path} has the headers {field_names}, and no {name!r}"
        )
    return F.col("row")[name]


def _validate_nodes(table: NodeTable, held: DataFrame, ids: _NodeIdBuilder) -> Snapshot:
    """Return ``id, row, reason, copies``, where ``reason`` is null for valid nodes."""
    keyed_df = held.withColumn(
        "id", ids.of(table.label, _get_field(held, table, table.id))
    )
    # Rows with a null key are not duplicates of each other, so put each in its own group.
    keyed_df = keyed_df.withColumn(
        "keyless", F.when(F.isnull("id.key"), F.monotonically_increasing_id())
    )
    grouped = keyed_df.groupBy("id", "keyless")
    deduplicated_df = grouped.agg(F.expr("min(row) AS row"), F.expr("count(*) AS rows"))
    reason_expr = "if(id.key IS NULL, 'null key', NULL)"
    outcomes_expr = (
        f"stack(2, {reason_expr}, 1L, 'repeated key', rows - 1) AS (reason, copies)"
    )
    return _checkpoint_with_counts(
        deduplicated_df.selectExpr("id", "row", outcomes_expr).filter("copies > 0")
    )


def _validate_edges(
    table: EdgeTable, held: DataFrame, ids: _NodeIdBuilder, known: DataFrame
) -> Snapshot:
    """Return ``src, dst, type, row, reason, copies``, where ``reason`` is null for valid edges."""
    source, target = (
        _get_field(held, table, name) for name in (table.source, table.target)
    )
    endpoint_columns = {
        "src": ids.of(table.source_label, source),
        "dst": ids.of(table.target_label, target),
    }
    reason = F.when(source.isNull() | target.isNull(), "null end")
    reason = reason.when(F.expr("NOT (src_known AND dst_known)"), "unknown end")
    result_columns = {
        "type": F.lit(table.type),
        "reason": reason,
        "copies": F.expr("1L"),
    }
    validated_df = with_endpoint_flags(
        held.withColumns(endpoint_columns), known, known
    ).withColumns(result_columns)
    annotated_df = validated_df.withMetadata(
        "row", {"ends": [table.source.lower(), table.target.lower()]}
    )
    return _checkpoint_with_counts(annotated_df.drop("src_known", "dst_known"))


def _checkpoint_with_counts(validated_df: DataFrame) -> Snapshot:
    """Snapshot validated rows, counting input records as ``total`` and valid ones as ``stored``."""
    total = F.expr("coalesce(sum(copies), 0)")
    stored = F.expr("count_if(reason IS NULL)")
    return snapshot(validated_df, total=total, stored=stored)


def _union_valid_rows(results: list[Snapshot], *base_exprs: str) -> DataFrame:
    """Union the valid rows of all ``results``, selecting ``base_exprs`` and the properties."""
    row_fields = [result.frame.schema["row"] for result in results]
    property_fields = [
        [
            field
            for field in row_field.dataType
            if field.name.lower() not in row_field.metadata.get("ends", [])
        ]
        for row_field in row_fields
    ]
    types_by_name = defaultdict(set)
    for column in sum(property_fields, []):
        types_by_name[column.name.lower()].add(column.dataType)

    def build_property_column(name: str) -> Column:
        value, alias = F.col("row")[name], name
        while (
            alias.lower() in _RESERVED_COLUMNS
            or alias != name
            and alias.lower() in types_by_name
        ):
            alias += "_"
        return (
            value if len(types_by_name[name.lower()]) == 1 else value.cast("string")
        ).alias(alias)

    return union_all(
        result.frame.filter("reason IS NULL").select(
            *map(F.expr, base_exprs),
            *(build_property_column(column.name) for column in columns),
        )
        for result, columns in zip(results, property_fields)
    )
