"""Run a batch or streaming job: ``python -m knotwork JOB INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass, replace
from datetime import date
from typing import Any

from knotwork.plans.graphs.building import EdgeTable, NodeTable, build_graph
from knotwork.plans.graphs.running import ALGORITHMS, run_algorithm
from knotwork.plans.patients.intake import run_patient_intake
from knotwork.plans.patients.job import map_patient_journeys
from knotwork.plans.payments.backtest import backtest_rules
from knotwork.plans.payments.job import find_fraud_rings
from knotwork.plans.plant.job import assess_plant_risk
from knotwork.plans.plant.loading import (
    load_plant_graph,
    load_readings,
    reload_plant_tables,
)
from knotwork.plans.transit.job import plan_disruption, route_by_name
from knotwork.runtime import snapshot_scope
from knotwork.session import build_session
from knotwork.sources.importing import import_csv
from knotwork.sources.store import Store
from knotwork.streaming import jobs as streams
from knotwork.streaming.batches import Sink, read_stream

JOBS = {
    "import-csv": import_csv,
    "fraud-rings": find_fraud_rings,
    "fraud-backtest": backtest_rules,
    "plant-load": load_plant_graph,
    "plant-reload": reload_plant_tables,
    "plant-readings": load_readings,
    "plant-risk": assess_plant_risk,
    "transit-disruption": plan_disruption,
    "patient-journeys": map_patient_journeys,
    "patient-intake": run_patient_intake,
}
STREAMS = {
    "stream-daily-totals": streams.DAILY_TOTALS,
    "stream-card-links": streams.CARD_LINKS,
    "stream-fraud-groups": streams.FRAUD_GROUPS,
    "stream-risk-alerts": streams.RISK_ALERTS,
    "stream-readings": streams.READINGS,
    "stream-feeds": streams.FEEDS,
    "stream-cohort": streams.COHORT,
    "stream-trip-routes": streams.TRIP_ROUTES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the requested job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("knotwork").setLevel(logging.INFO)
    spark = build_session(f"knotwork {args.job}")
    if args.job in JOBS:
        job = JOBS[args.job]
        job(spark, args.input_dir, args.output_dir, **_resolve_settings(job, args))
    elif args.job == "build-graph":
        nodes = [NodeTable(**table) for table in args.nodes]
        edges = [EdgeTable(**table) for table in args.edges]
        report = build_graph(Store(spark, args.store_dir), args.graph, nodes, edges)
        report.show(len(nodes) + len(edges), truncate=False)
    elif args.job == "run-algorithm":
        run_args = (
            Store(spark, args.store_dir),
            args.graph,
            args.algorithm,
            args.property,
        )
        filters = {"labels": args.labels, "types": args.types}
        print(
            run_algorithm(*run_args, **filters, settings=args.settings),
            "nodes got a value",
        )
    elif args.job == "route":
        with snapshot_scope(spark):
            station_names = args.source, args.target, args.closed
            for stop in route_by_name(spark, args.input_dir, *station_names).collect():
                print(*stop, sep="\t")
    elif args.job == "unused":
        for folder in Store(spark, args.store_dir).unused_folders():
            print(folder)
    else:
        job = STREAMS[args.job]
        input_stream = read_stream(
            spark, args.input_dir, job.table, args.files_per_batch
        )
        sink = Sink(Store(spark, args.output_dir), args.interval)
        with snapshot_scope(spark):
            job.start(input_stream, sink, args.static_dir).awaitTermination()


def _get_default_settings(job: Callable) -> dict[str, Any]:
    """Return a job's parameter defaults, skipping the session and input/output directories."""
    return {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[3:]
    }


def _add_setting_arguments(
    parser: argparse.ArgumentParser, settings: dict[str, Any]
) -> None:
    """Add a CLI option per setting or dataclass field, inferring its type from the default."""
    for name, default in settings.items():
        if is_dataclass(default):
            _add_setting_arguments(parser, asdict(default))
            continue
        kwargs = {"type": type(default)}
        if isinstance(default, tuple):
            kwargs = {"type": type(default[0]), "nargs": "+"}
        elif isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, date):
            kwargs = {"type": date.fromisoformat}
        elif default is inspect.Parameter.empty:
            kwargs = {"type": json.loads, "required": True, "help": "as JSON"}
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, **{"default": default, "help": "default: %(default)s"} | kwargs
        )


def _resolve_settings(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve(name: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(
                default, **{field: getattr(args, field) for field in asdict(default)}
            )
        return getattr(args, name)

    return {
        name: resolve(name, default)
        for name, default in _get_default_settings(job).items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="knotwork", description="Graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_subparser(name: str, function: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(function)
        formatter = argparse.RawDescriptionHelpFormatter
        summary = doc.splitlines()[0]
        return subparsers.add_parser(
            name, help=summary, description=doc, formatter_class=formatter
        )

    def add_job_command(
        name: str, function: Callable, input_help: str
    ) -> argparse.ArgumentParser:
        command = add_subparser(name, function)
        command.add_argument("input_dir", help=input_help)
        command.add_argument(
            "output_dir", help="folder of the store that receives the results"
        )
        return command

    for name, function in JOBS.items():
        command = add_job_command(name, function, "folder with the input files")
        _add_setting_arguments(command, _get_default_settings(function))
    for name, job in STREAMS.items():
        command = add_job_command(
            name, job.begin, f"folder that Parquet files of {job.table} land in"
        )
        command.add_argument(
            "--interval", help='such as "1 minute"; without it, catch up and stop'
        )
        command.add_argument(
            "--files-per-batch", type=int, help="the most files in a micro-batch"
        )
        command.set_defaults(static_dir=None)
        if job.static_inputs:
            command.add_argument(
                "--static-dir", required=True, help="folder with the other tables"
            )

    def add_graph_command(name: str, function: Callable) -> argparse.ArgumentParser:
        command = add_subparser(name, function)
        command.add_argument("store_dir", help="folder of the store")
        command.add_argument("graph", help="name of the graph in the store")
        return command

    build = add_graph_command("build-graph", build_graph)
    for flag, table_cls in (("--nodes", NodeTable), ("--edges", EdgeTable)):
        help_text = f"per table, as JSON: {', '.join(field.name for field in fields(table_cls))}"
        build.add_argument(
            flag, type=json.loads, nargs="+", required=True, help=help_text
        )
    run = add_graph_command("run-algorithm", run_algorithm)
    run.add_argument("algorithm", choices=ALGORITHMS)
    run.add_argument("property", help="name of the node property to write")
    run.add_argument(
        "--labels", nargs="+", default=(), help="see only nodes with one of these"
    )
    run.add_argument(
        "--types", nargs="+", default=(), help="see only edges of these types"
    )
    run.add_argument(
        "--settings", type=json.loads, help="the algorithm's settings, as JSON"
    )

    route = subparsers.add_parser(
        "route", help=inspect.getdoc(route_by_name).splitlines()[0]
    )
    route.add_argument("input_dir", help="folder with the stations and their links")
    route.add_argument("source", help="name of the first station")
    route.add_argument("target", help="name of the last station")
    route.add_argument("--closed", help="name of a station to avoid")
    unused = subparsers.add_parser(
        "unused", help="List the folders of a store that can be deleted."
    )
    unused.add_argument("store_dir", help="folder of a store that no job is writing to")
    return parser


if __name__ == "__main__":
    main()
