"""Load a film catalogue, report on it, or run any of the library's named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cinelake.plans.basics.credits import get_acting_credits
from cinelake.plans.editions.merge import merge_edition, read_edition
from cinelake.plans.ingest import landed
from cinelake.plans.ingest.archive import archive_delivery
from cinelake.plans.ingest.load import LoadRules, load_delivery
from cinelake.plans.insights.feed import HISTORY_TABLE, build_rating_history
from cinelake.plans.insights.sketches import SKETCH_TABLE, build_actor_sketches
from cinelake.plans.quality.quarantine import quarantine
from cinelake.plans.reports.lines import build_ranking_lines, write_profile_report
from cinelake.plans.reports.profiles import DEFAULT_RULES, ReportRules
from cinelake.registry import all_queries
from cinelake.session import build_session
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.dump_files import read_dump_stream
from cinelake.sources.folders import Folder
from cinelake.sources.schemas import (
    CREDITS,
    DATASETS,
    PEOPLE,
    RATINGS,
    READINGS,
    TITLES,
)
from cinelake.sources.scratch import scratch_scope
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.credits import ActorTotals, CostarLinks
from cinelake.streaming.dumps import DumpLoader
from cinelake.streaming.rankings import BestTitles, TopActors, TopGenres
from cinelake.streaming.ratings import CurrentRatings, DailyActivity, RatingJumps

# Each streaming job with the schema of its input and the warehouse tables that it holds fixed.
_STREAMS = {
    "top-actors": (TopActors, CREDITS.schema, [PEOPLE]),
    "top-genres": (TopGenres, TITLES.schema, []),
    "best-titles": (BestTitles, READINGS, [TITLES, RATINGS]),
    "actor-totals": (ActorTotals, CREDITS.schema, [TITLES, RATINGS]),
    "costar-links": (CostarLinks, CREDITS.schema, []),
    "current-ratings": (CurrentRatings, READINGS, [RATINGS]),
    "daily-activity": (DailyActivity, READINGS, [TITLES]),
    "rating-jumps": (RatingJumps, READINGS, []),
}
_LOADERS = {
    "load-titles": TITLES,
    "load-ratings": RATINGS,
    "load-credits": CREDITS,
    "load-people": PEOPLE,
}


def ingest(args: argparse.Namespace) -> None:
    """Unpack a delivery of gzipped dumps and replace the four tables of the warehouse."""
    warehouse = _create_warehouse(args)
    for dataset in DATASETS:
        if not Folder(warehouse.spark, f"{args.delivery}/{dataset.name}").glob("*.gz"):
            raise SystemExit(
                f"{args.delivery} has no {dataset.name}/*.gz; nothing was replaced"
            )
    rules = LoadRules(only_current=not args.keep_all_rows, n_buckets=args.buckets)
    stored = load_delivery(warehouse, args.delivery, args.landing, rules)
    stored.show(sum(len(dataset.columns) for dataset in DATASETS), truncate=False)


def archive(args: argparse.Namespace) -> None:
    """Keep every line of a delivery in a data folder, for the quality checks and merges."""
    archive_delivery(args.delivery, DataFolder(_create_session(args), args.data))


def reconcile(args: argparse.Namespace) -> None:
    """Compare the landed text with the stored tables, without changing either."""
    warehouse = _create_warehouse(args)
    landed.reconcile(
        landed.register_landing_tables(warehouse, args.landing), warehouse.catalogue()
    ).show()


def merge(args: argparse.Namespace) -> None:
    """Merge the edition that is archived in a data folder into the four tables of the warehouse."""
    warehouse = _create_warehouse(args)
    merge_edition(warehouse, read_edition(DataFolder(warehouse.spark, args.data)))


def store(args: argparse.Namespace) -> None:
    """Work out the quarantine, rating history or actor sketches and keep them in the warehouse."""
    warehouse = _create_warehouse(args)
    data = DataFolder(warehouse.spark, args.data)
    if args.table == "quarantine":
        quarantine(
            warehouse, {dataset: data.dump_lines(dataset) for dataset in DATASETS}
        )
    elif args.table == "rating-history":
        warehouse.replace(HISTORY_TABLE, build_rating_history(data.readings))
    else:
        warehouse.replace(
            SKETCH_TABLE,
            build_actor_sketches(get_acting_credits(data.credits), data.titles),
        )


def rankings(args: argparse.Namespace) -> None:
    """Print the top genre per decade, the best title per year and the busiest actors."""
    lines = build_ranking_lines(
        _create_warehouse(args).catalogue(), _create_report_rules(args)
    )
    for row in lines.orderBy("section", "pos").toLocalIterator():
        print(row.line)


def profiles(args: argparse.Namespace) -> None:
    """Write every actor's profile as one line of text to a new folder."""
    write_profile_report(
        _create_warehouse(args).catalogue(), args.output, _create_report_rules(args)
    )


def watch(args: argparse.Namespace) -> None:
    """Feed a folder's new files to a streaming job: dumps to a loader, Parquet to any other."""
    warehouse = _create_warehouse(args)
    spark = warehouse.spark
    if dataset := _LOADERS.get(args.job):
        job = DumpLoader(
            spark, args.home, dataset, f"{warehouse.location}/{dataset.name}_arrivals"
        )
        stream = read_dump_stream(spark, args.inbox)
    else:
        job_type, schema, fixed = _STREAMS[args.job]
        job = job_type(spark, args.home, *map(warehouse.catalogue().table, fixed))
        stream = spark.readStream.schema(schema).parquet(args.inbox)
    if args.every:
        job.start(stream, args.every).awaitTermination()
    else:
        job.catch_up(stream)
        job.result().show()


def queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in all_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = all_queries()[args.name](_create_session(args), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(arguments: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    with scratch_scope():
        args.command(args)


def _parser() -> argparse.ArgumentParser:
    spark = argparse.ArgumentParser(add_help=False)
    spark.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, KEY=VALUE",
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the typed tables"
    )
    warehouse.add_argument(
        "--database", default="cinelake", help="their database in the catalog"
    )
    report = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    report.add_argument("--as-of-year", type=int, default=DEFAULT_RULES.as_of_year)
    report.add_argument("--list-length", type=int, default=DEFAULT_RULES.list_length)
    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument(
        "--delivery", required=True, help="has a folder of *.gz per dataset"
    )
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of <table>.parquet")

    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        parents = (spark, *parents)
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    loading = add(ingest, warehouse, delivery)
    loading.add_argument(
        "--landing", required=True, help="folder for the unpacked text"
    )
    layout = loading.add_mutually_exclusive_group()
    layout.add_argument(
        "--buckets", type=int, help="bucket titles, ratings and people by id"
    )
    layout.add_argument(
        "--keep-all-rows",
        action="store_true",
        help="also store repeated ids and rows without one",
    )
    add(archive, delivery, data)
    add(reconcile, warehouse).add_argument(
        "--landing", required=True, help="the unpacked text"
    )
    add(merge, warehouse, data)
    storing = add(store, warehouse, data)
    storing.add_argument(
        "table", choices=("quarantine", "rating-history", "actor-sketches")
    )
    add(rankings, report)
    add(profiles, report).add_argument("--output", required=True, help="a new folder")
    watching = add(watch, warehouse)
    watching.add_argument("job", choices=_STREAMS | _LOADERS)
    watching.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    watching.add_argument(
        "--home", required=True, help="folder of the job's tables and checkpoint"
    )
    watching.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )
    add(queries)
    running = add(run, data)
    running.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'queries'"
    )
    running.add_argument(
        "--output", help="a new Parquet folder; by default a few rows are shown"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(f"cinelake {args.command.__name__}", dict(args.conf))


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.database, args.warehouse)


def _create_report_rules(args: argparse.Namespace) -> ReportRules:
    return ReportRules(as_of_year=args.as_of_year, list_length=args.list_length)
