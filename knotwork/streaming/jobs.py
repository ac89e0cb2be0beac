"""Streaming job definitions. Each declares its source table and loads any static inputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from knotwork.plans.payments.model import read_graph, read_nodes
from knotwork.plans.payments.rings import account_groups
from knotwork.runtime import materialize
from knotwork.sources.tables import read_tables
from knotwork.streaming import patients, payments, plant, rings, transit
from knotwork.streaming.batches import Sink


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over ``table``. ``begin`` takes the stream, any static inputs and the sink."""

    table: str
    begin: Callable[..., StreamingQuery]
    static_inputs: Callable[[SparkSession, str], list[DataFrame]] | None = None

    def start(
        self, stream_df: DataFrame, sink: Sink, static_dir: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, loading its static inputs from ``static_dir``."""
        static_dfs = (
            self.static_inputs(stream_df.sparkSession, static_dir)
            if self.static_inputs
            else []
        )
        return self.begin(stream_df, *static_dfs, sink)


def _read_payment_nodes(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_nodes(spark, folder)]


def _read_at_risk_accounts(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        materialize(account_groups(read_graph(spark, folder)).filter("fraud_risk = 1"))
    ]


def _read_machines(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "machines")


def _read_network_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "stations", "station_links", "station_closures")


DAILY_TOTALS = StreamJob("pay_edges", payments.start_daily_totals)
CARD_LINKS = StreamJob("pay_edges", rings.start_card_links, _read_payment_nodes)
FRAUD_GROUPS = StreamJob("pay_edges", rings.start_fraud_groups, _read_payment_nodes)
RISK_ALERTS = StreamJob("pay_edges", payments.start_risk_alerts, _read_at_risk_accounts)
READINGS = StreamJob("sensor_logs", plant.start_readings)
FEEDS = StreamJob("machine_feeds", plant.start_feeds, _read_machines)
COHORT = StreamJob("patient_procedures", patients.start_cohort)
TRIP_ROUTES = StreamJob(
    "trip_requests", transit.start_trip_routes, _read_network_tables
)
