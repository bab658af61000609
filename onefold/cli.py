"""Load, check and query a member warehouse from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from onefold.catalog import TABLES, compact_table, create_views
from onefold.functions.dates import utc_now
from onefold.matching.adjudication import publish_reviewed_golden_records
from onefold.matching.classifier import Matcher, train_matcher
from onefold.matching.clustering import publish_fuzzy_golden_records
from onefold.matching.resolution import RESOLVED_TABLES, REVIEW_QUEUE, resolve
from onefold.model.feeds import FEEDS
from onefold.model.schema import Table
from onefold.model.tables import CHANGES, DELIVERIES, LAYERS, REVIEWS, SILVER
from onefold.plans import deliveries, refresh
from onefold.plans.bronze import ingest_feeds
from onefold.plans.changes import merge_changes, publish_gold_changes, publish_history
from onefold.plans.crosswalk import publish_crosswalk
from onefold.plans.gold import load_gold
from onefold.plans.gold_history import publish_gold_history
from onefold.plans.purge import purge_deleted
from onefold.plans.silver import load_silver, reprocess_quarantine
from onefold.plans.watermarks import load_since_watermarks
from onefold.quality.constraints import LoadRefused, build_constraint_checks
from onefold.quality.member_checks import member_checks
from onefold.quality.suite import ChecksFailed, run_checks
from onefold.queries import bronze, changes, gold, matching, quality, reports, silver
from onefold.session import build_session
from onefold.sources.scratch import scratch_scope
from onefold.sources.warehouse import Warehouse
from onefold.streaming.batches import read_parquet_stream
from onefold.streaming.changes import golden_id_job, latest_state_job
from onefold.streaming.layers import (
    file_ingestion_job,
    gold_job,
    publish_live_gold,
    silver_job,
)
from onefold.streaming.monitor import quality_monitor_job

STREAM_JOBS = {
    "deliveries": lambda _: file_ingestion_job(),
    "silver": lambda _: silver_job(),
    "gold": lambda _: gold_job(),
    "quality": lambda _: quality_monitor_job(),
    "latest-state": lambda _: latest_state_job(),
    "golden-ids": lambda warehouse: golden_id_job(warehouse.snapshot()),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in `onefold.queries`, keyed by name."""
    return {
        name: function
        for module in (bronze, silver, gold, changes, quality, reports, matching)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a check fails or a strict load is rejected."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in get_named_queries().items()
        }
        sys.stdout.write(
            "".join(f"{name:30}{summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("onefold").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    with scratch_scope(spark):
        try:
            options.run(Warehouse(spark, options.warehouse), options)
        except (ChecksFailed, LoadRefused) as error:
            print(error, file=sys.stderr)
            if isinstance(error, LoadRefused):
                error.violations.show(truncate=False)
            return 1
    return 0


def _read_input(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    return warehouse.spark.read.schema(table.ddl).parquet(path)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild every layer from the exports in a folder."""
    refresh_kwargs = {"reset": not options.resume, "succession": options.succession}
    print(
        refresh.full_refresh(
            warehouse, options.feeds, options.run_at, options.rules, **refresh_kwargs
        )
    )


def _land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest new records from a folder of source exports into bronze."""
    ingest_feeds(warehouse, options.feeds, options.run_at)


def _silver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage new bronze rows into silver."""
    if options.by_watermark:
        print(
            f"Added {load_since_watermarks(warehouse, options.run_at, options.rules).rows_added} rows."
        )
    elif options.from_quarantine:
        print(
            f"Added {reprocess_quarantine(warehouse, options.run_at, options.rules).rows_added} rows."
        )
    else:
        load_silver(warehouse, options.run_at, options.rules, strict=options.strict)


def _gold(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge silver into gold and rebuild lineage."""
    if options.from_stream:
        publish_live_gold(warehouse)
    else:
        load_gold(warehouse, options.run_at, strict=options.strict)
    if options.crosswalk:
        publish_crosswalk(warehouse)
    if options.fuzzy:
        publish_fuzzy_golden_records(warehouse)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the data-quality checks and log their results."""
    checks = [
        *member_checks(options.run_at.date()),
        *(build_constraint_checks(*LAYERS) if options.constraints else []),
    ]
    print(f"All {len(run_checks(warehouse, checks, options.run_at))} checks passed.")


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge CDC inserts, updates and deletes into silver."""
    changes_df = _read_input(warehouse, CHANGES, options.changes)
    if options.announce:
        publish_gold_changes(warehouse, changes_df)
    merge_changes(warehouse, changes_df)


def _history(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the version history of every source record from the full change log."""
    changes_df = _read_input(warehouse, CHANGES, options.changes)
    publish_history(warehouse, changes_df)
    if options.golden:
        publish_gold_history(warehouse, changes_df)


def _purge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Purge records deleted at the source from every layer and write an audit receipt."""
    receipt_df = purge_deleted(
        warehouse, _read_input(warehouse, CHANGES, options.changes), options.run_at
    )
    print(f"Removed or rebuilt {receipt_df.count()} rows.")


def _review(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish golden records with manual review decisions overriding the match key."""
    publish_reviewed_golden_records(
        warehouse, _read_input(warehouse, REVIEWS, options.reviews)
    )


def _correct(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest delivered correction files and merge their records into silver."""
    deliveries.apply_corrections(
        warehouse, _read_input(warehouse, DELIVERIES, options.files), options.run_at
    )


def _train(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Train a matcher on manually labeled pairs and save it."""
    train_matcher(
        _read_input(warehouse, REVIEWS, options.reviews),
        warehouse.read(SILVER),
        options.model,
    )


def _resolve(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run entity resolution on silver with a saved matcher."""
    resolve(warehouse, Matcher(options.model))
    snapshot = warehouse.snapshot()
    print(
        f"Found {snapshot.row_count(RESOLVED_TABLES.golden)} people; {snapshot.row_count(REVIEW_QUEUE)} cases await a review."
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stream Parquet files from a folder, processing each exactly once."""
    job = STREAM_JOBS[options.job](warehouse)
    job.start(
        warehouse,
        read_parquet_stream(warehouse.spark, options.inbox, job.source),
        options.every,
    ).awaitTermination()


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a read-only named query against a warehouse or a plain folder of Parquet tables."""
    _write_or_show(
        get_named_queries()[options.name](warehouse.spark, options.warehouse), options
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the warehouse's tables."""
    create_views(warehouse.snapshot())
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact a table's small files into evenly sized ones."""
    compact_table(warehouse, TABLES[options.table])


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="onefold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="the load time in UTC",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit supplies it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("feeds", help="the folder with each source's export")
    refresh_modes = refresh_parser.add_mutually_exclusive_group()
    refresh_modes.add_argument(
        "--resume",
        action="store_true",
        help="keep what is stored and add only what is missing",
    )
    refresh_modes.add_argument(
        "--succession",
        action="store_true",
        help="publish which new golden id follows each old one",
    )

    add_command("land", _land).add_argument(
        "feeds", help="the folder with each source's export"
    )

    silver_parser = add_command("silver", _silver)
    for load_parser in (refresh_parser, silver_parser):
        load_parser.add_argument(
            "--negative-epochs",
            dest="rules",
            action="store_const",
            const=[feed.accepting_negative_epochs() for feed in FEEDS],
            default=FEEDS,
            help="accept epoch birth dates before 1970",
        )
    silver_modes = silver_parser.add_mutually_exclusive_group()
    silver_modes.add_argument(
        "--strict",
        action="store_true",
        help="refuse the whole batch if a row breaks the schema",
    )
    silver_modes.add_argument(
        "--by-watermark",
        action="store_true",
        help="take only rows past their source's watermark",
    )
    silver_modes.add_argument(
        "--from-quarantine",
        action="store_true",
        help="retry rejected rows under amended rules",
    )

    gold_parser = add_command("gold", _gold)
    gold_modes = gold_parser.add_mutually_exclusive_group()
    gold_modes.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if a row would break a constraint",
    )
    gold_modes.add_argument(
        "--from-stream",
        action="store_true",
        help="publish the gold stream's records instead",
    )
    gold_parser.add_argument(
        "--crosswalk",
        action="store_true",
        help="also publish each person's id in every source",
    )
    gold_parser.add_argument(
        "--fuzzy",
        action="store_true",
        help="also publish records that merge near matches",
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("changes", help="a Parquet table of captured changes")
    merge_parser.add_argument(
        "--announce",
        action="store_true",
        help="first publish what they do to golden records",
    )

    add_command("check", _check).add_argument(
        "--constraints", action="store_true", help="also check lengths and keys"
    )
    history_parser = add_command("history", _history)
    history_parser.add_argument("changes", help="a Parquet table of captured changes")
    history_parser.add_argument(
        "--golden",
        action="store_true",
        help="also rebuild the history of every golden record",
    )

    add_command("purge", _purge).add_argument(
        "changes", help="a Parquet table of captured changes"
    )
    add_command("review", _review).add_argument(
        "reviews", help="a Parquet table of verdicts"
    )
    add_command("correct", _correct).add_argument(
        "files", help="a Parquet table of delivered files"
    )

    train_parser = add_command("train", _train)
    train_parser.add_argument("reviews", help="a Parquet table of verdicts")
    train_parser.add_argument("model", help="a new folder for the matcher")
    add_command("resolve", _resolve).add_argument(
        "model", help="the folder of a saved matcher"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox", help="the folder in which the files arrive")
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else stop once caught up",
    )

    add_command("compact", _compact).add_argument(
        "table", choices=TABLES, metavar="table"
    )

    query_parser = add_command("query", _query)
    sql_parser = add_command("sql", _sql)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    sql_parser.add_argument(
        "statement", help=f"it can use the tables {', '.join(TABLES)}"
    )
    for read_parser in (query_parser, sql_parser):
        read_parser.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
        read_parser.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="the rows to print without --output",
        )
    return parser
