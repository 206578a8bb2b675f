"""Command-line interface for the common jobs, with Parquet paths as input and output."""

import argparse
import csv
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from collabgraph import schemas
from collabgraph.analytics.graph_stats import audit_graph
from collabgraph.graph import Graph
from collabgraph.jobs.builds import build_harvest_graphs, build_search_graph
from collabgraph.jobs.harvest_distances import harvest_distances
from collabgraph.jobs.intake import store_entries_from_files
from collabgraph.operators.paths import (
    UnknownAuthorError,
    distance,
    named_path,
    path_evidence,
)
from collabgraph.session import session_builder
from collabgraph.sources.files import read_table, write_table
from collabgraph.sources.graph_store import load_graph, load_harvest_graph


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        for report in options.run(session_builder().getOrCreate(), options):
            _print_report(report)
    except UnknownAuthorError as error:
        raise SystemExit(str(error)) from error


def _print_report(report: DataFrame) -> None:
    """Print every row as TSV, holding only one partition on the driver at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report.columns)
    writer.writerows(report.toLocalIterator())
    print()


def _run_entries(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Turn a folder of saved pages into a table of entries."""
    return [
        store_entries_from_files(spark, options.folder, options.root, options.strict)
        .groupBy()
        .count()
    ]


def _run_harvest(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Build the graph of every harvest from a table of pages."""
    pages = read_table(spark, options.pages, schemas.FEED_PAGES)
    harvests = read_table(spark, options.harvests, schemas.HARVESTS)
    report = build_harvest_graphs(pages, harvests, options.root, options.strict).report
    return [write_table(report, f"{options.root}/report").orderBy("harvest_id")]


def _run_build(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Build the graph of the papers that match a search."""
    papers = read_table(spark, options.papers, schemas.PAPERS)
    return [
        build_search_graph(
            papers, options.search, options.root, options.max_papers
        ).report
    ]


def _run_harvest_distances(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    """Build the graph of every harvest, and answer a table of requests by name in each."""
    pages = read_table(spark, options.pages, schemas.FEED_PAGES)
    harvests = read_table(spark, options.harvests, schemas.HARVESTS)
    requests = read_table(spark, options.requests, schemas.NAME_REQUESTS)
    distances = harvest_distances(
        pages, harvests, requests, options.root, options.strict
    ).answers
    return [distances.groupBy("distance").count().orderBy("distance")]


def _run_distance(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show how far apart two authors are, along which chain of names and through which papers."""
    endpoints = map(int if options.ids else str, (options.source, options.target))
    with _open_graph(spark, options) as graph:
        result = distance(graph, *endpoints, options.depth)
        reports = {
            "distance": result,
            "chain": named_path(graph, result.select("path")).orderBy("step"),
            "evidence": path_evidence(graph, result.select("path")).orderBy(
                "hop", "paper_id"
            ),
        }
    if options.output is None:
        return list(reports.values())
    return [
        write_table(report, f"{options.output}/{name}")
        for name, report in reports.items()
    ][:1]


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Count the defects of a saved graph."""
    return [audit_graph(_open_graph(spark, options))]


def _open_graph(spark: SparkSession, options: argparse.Namespace) -> Graph:
    if options.harvest is None:
        return load_graph(spark, options.root)
    return load_harvest_graph(spark, options.root, options.harvest)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="collabgraph", description="Co-authorship analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    for ingest_parser in (
        add_command("entries", _run_entries, "folder", "root"),
        add_command("harvest", _run_harvest, "pages", "harvests", "root"),
        add_command(
            "ask-harvests",
            _run_harvest_distances,
            "pages",
            "harvests",
            "requests",
            "root",
        ),
    ):
        ingest_parser.add_argument(
            "--strict", action="store_true", help="fail on an unreadable page"
        )
    build_parser = add_command("build", _run_build, "papers", "root")
    build_parser.add_argument(
        "--search", default="all", help="for example ti:graph+AND+cat:stat.TH"
    )
    build_parser.add_argument(
        "--max-papers", type=int, help="use only the first matches"
    )
    distance_parser = add_command("distance", _run_distance, "root", "source", "target")
    distance_parser.add_argument(
        "--ids", action="store_true", help="source and target are author ids, not names"
    )
    distance_parser.add_argument(
        "--depth", type=int, help="default 3 for names and 10 for ids"
    )
    distance_parser.add_argument(
        "--output",
        help="write the distance, the chain and the evidence as tables under this folder",
    )
    for query_parser in (distance_parser, add_command("audit", _run_audit, "root")):
        query_parser.add_argument(
            "--harvest",
            type=int,
            help="use this harvest's graph, under the root of a harvest job",
        )
    return parser
