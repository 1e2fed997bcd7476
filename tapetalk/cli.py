"""Command-line interface: one subcommand per job and dashboard query, plus `plan` for reports."""

from __future__ import annotations

import argparse
import csv
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapetalk.functions.grains import GRAINS
from tapetalk.functions.instants import parse_day, parse_instant
from tapetalk.jobs import candles as candle_jobs
from tapetalk.jobs import trades as trade_jobs
from tapetalk.jobs.posts import rebuild_mention_history
from tapetalk.jobs.rollover import PostTables, roll_over
from tapetalk.jobs.system import Pipeline
from tapetalk.operators import dashboard
from tapetalk.operators.mentions import surviving_posts
from tapetalk.plans.catalog import all_plans
from tapetalk.schemas import CAPTURE_SCHEMAS
from tapetalk.session import build_session
from tapetalk.sources.archive import (
    DEFAULT_FILE_PREFIX,
    NumberedArchive,
    PartitionedArchive,
)
from tapetalk.sources.keyed_table import KeyedTable
from tapetalk.sources.stores import MirroredTable, ServingStore, StoreBackedTable
from tapetalk.sources.tables import (
    LAYOUTS,
    AdditiveTable,
    blocks_between,
    candle_table,
    mention_table,
    open_table,
    post_table,
)
from tapetalk.sources.topics import open_topic
from tapetalk.sources.watchlist import read_watchlist
from tapetalk.streaming.candles import start_archive_candles, start_live_candles
from tapetalk.streaming.posts import start_post_job
from tapetalk.streaming.runner import StreamRun
from tapetalk.streaming.trades import (
    start_publisher_quarantine,
    start_trade_archiver,
    start_trade_publisher,
    read_watchlist_trades,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | StreamingQuery | None]


def serving_store(text: str) -> ServingStore:
    """Parse a serving store config from a JSON object with `format` and data source options.

    Objects nested under `candles`, `mentions` or `posts` hold per-table options.
    """

    def stringify_values(options: dict) -> dict[str, str]:
        return {name: str(value) for name, value in dict(options).items()}

    config = dict(json.loads(text))
    if "format" not in config:
        raise ValueError("a store needs a format")
    table_options = {
        kind: stringify_values(config.pop(kind)) for kind in LAYOUTS if kind in config
    }
    return ServingStore(
        str(config.pop("format")), stringify_values(config), table_options
    )


_TOPIC = {
    "type": open_topic,
    "required": True,
    "help": "a folder, or kafka://servers/topic",
}
_DAY = {"type": parse_day, "required": True, "help": "a UTC date such as 2025/1/9"}
_TIME = {"type": parse_instant, "help": "such as 2025-01-09T12:00:00.000Z"}

# Shared option definitions. Each command selects its options by name.
_OPTIONS: dict[str, dict] = {
    "feed": _TOPIC,
    "trade-topic": _TOPIC,
    "post-topic": _TOPIC,
    "watchlist": {
        "required": True,
        "help": "a text file with one pair per line, or a .parquet",
    },
    "pairs": {
        "type": int,
        "default": 5,
        "help": "how many watchlist entries to follow",
    },
    "archive": {"required": True, "help": "the archive's root folder"},
    "layout": {"choices": ["partitioned", "numbered"], "default": "partitioned"},
    "prefix": {
        "default": DEFAULT_FILE_PREFIX,
        "help": "how a numbered archive's file names begin",
    },
    "candles": {"required": True, "help": "the candle table's folder"},
    "mentions": {"required": True, "help": "the mention table's folder"},
    "posts": {"required": True, "help": "the post table's folder"},
    "trades": {"required": True, "help": "typed trades in Parquet"},
    "root": {
        "required": True,
        "help": "the folder that holds everything the command writes",
    },
    "kind": {"choices": list(LAYOUTS), "required": True},
    "checkpoint": {"required": True, "help": "the job's own progress folder"},
    "interval": {
        "help": "keep running at this pace, such as '1 minute'; else catch up and end"
    },
    "position": {"choices": ["earliest", "latest"], "default": "latest"},
    "start-day": _DAY,
    "last-day": _DAY,
    "current-day": _DAY,
    "mark": {"type": int, "help": "skip files numbered up to this"},
    "now": _TIME,
    "start": _TIME | {"required": True},
    "end": _TIME | {"required": True},
    "minutes": {"type": int, "default": 30, "help": "how far the overview looks back"},
    "symbol-limit": {"type": int, "default": 10},
    "tweet-limit": {"type": int, "default": 10},
    "symbol": {"required": True},
    "frequency": {"choices": GRAINS, "required": True},
    "name": {"choices": sorted(all_plans()), "required": True, "metavar": "NAME"},
    "data": {"required": True, "help": "a capture folder"},
    "arguments": {
        "type": json.loads,
        "default": {},
        "help": "the plan's arguments, as JSON",
    },
    "output": {
        "help": "write the result to this new Parquet folder, instead of printing CSV"
    },
    "quarantine": {"help": "a table's folder, for the trades that no line can carry"},
    "cutoff": _TIME | {"required": True},
    "history": {
        "required": True,
        "help": "the folder with the historical posts and mentions",
    },
    "journal": {"help": "the progress folder of tables that live in --store alone"},
    "store": {
        "type": serving_store,
        "help": 'a serving store, such as {"format": "orc", "path": "/serving/{table}"}',
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the named options. A `?` suffix means optional."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def question(*options: str) -> Callable[[Command], Command]:
    """Register a query that reads each table from its directory, falling back to `--store`."""
    return command(*_with_optional_tables(options), "history?", "store", "output")


def table_job(*options: str) -> Callable[[Command], Command]:
    """Register a job that writes each table incrementally to its directory, `--store`, or both."""
    return command(*_with_optional_tables(options), "store", "journal")


def _with_optional_tables(options: Sequence[str]) -> list[str]:
    return [f"{name}?" if name in LAYOUTS else name for name in options]


@command(
    "feed", "watchlist", "pairs", "trade-topic", "quarantine", "checkpoint", "interval"
)
def publish_feed(spark: SparkSession, given: Arguments) -> None:
    """Publish trades from the exchange feed to the trade topic."""
    watchlist = read_watchlist(spark, given.watchlist)
    config = _run(given)
    trades = read_watchlist_trades(spark, given.feed, watchlist, config, given.pairs)
    active_queries = [start_trade_publisher(trades, given.trade_topic, config)]
    if given.quarantine:
        quarantine = trade_jobs.quarantine_table(spark, given.quarantine)
        quarantine_config = StreamRun(f"{given.checkpoint}/quarantine", given.interval)
        active_queries.append(
            start_publisher_quarantine(trades, quarantine, quarantine_config)
        )
    # Poll the queries in turn so that a failure in either one terminates the command.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


@command("trade-topic", "archive", "checkpoint", "interval")
def archive_trades(spark: SparkSession, given: Arguments) -> StreamingQuery:
    """Archive the trade topic as CSV files partitioned by arrival date."""
    archive = PartitionedArchive(given.archive)
    return start_trade_archiver(spark, given.trade_topic, archive, _run(given))


@table_job(
    "archive",
    "layout",
    "prefix",
    "candles",
    "start-day",
    "mark",
    "checkpoint",
    "interval",
)
def stream_candles(spark: SparkSession, given: Arguments) -> StreamingQuery:
    """Merge archive files into the candle table as they arrive. Safe to run after a backfill."""
    table = _open_writable_table(spark, given, "candles")
    config = _run(given)
    return start_archive_candles(
        spark, _open_archive(given), table, config, given.start_day, mark=given.mark
    )


@table_job("trade-topic", "candles", "checkpoint", "interval")
def live_candles(spark: SparkSession, given: Arguments) -> StreamingQuery:
    """Aggregate the trade topic directly into a dedicated candle table."""
    table = _open_writable_table(spark, given, "candles")
    return start_live_candles(spark, given.trade_topic, table, _run(given))


@table_job("post-topic", "position", "posts", "mentions", "checkpoint", "interval")
def stream_posts(spark: SparkSession, given: Arguments) -> StreamingQuery:
    """Ingest posts and incrementally update the mention table."""
    posts = _open_writable_table(spark, given, "posts")
    mentions = _open_writable_table(spark, given, "mentions")
    return start_post_job(
        spark, given.post_topic, posts, mentions, _run(given), given.position
    )


@command("feed", "post-topic", "watchlist", "pairs", "root")
def catch_up(spark: SparkSession, given: Arguments) -> None:
    """Run the full pipeline on new records from the exchange feed and the post topic."""
    watchlist = read_watchlist(spark, given.watchlist)
    Pipeline(spark, given.root).catch_up(
        given.feed, given.post_topic, watchlist, given.pairs
    )


@table_job("archive", "prefix", "candles", "start-day", "mark")
def backfill_candles(spark: SparkSession, given: Arguments) -> None:
    """Backfill the candle table from a numbered archive, beginning at the start day."""
    archive = NumberedArchive(given.archive, given.prefix)
    candle_jobs.backfill_candles(
        archive, _open_batch_candle_table(spark, given), given.start_day, given.mark
    )


@table_job("archive", "prefix", "candles", "current-day", "mark")
def resume_candles(spark: SparkSession, given: Arguments) -> None:
    """Merge a numbered archive's unprocessed files for the given day and the previous day."""
    archive = NumberedArchive(given.archive, given.prefix)
    candle_jobs.resume_candles(
        archive, _open_batch_candle_table(spark, given), given.current_day, given.mark
    )


@command("trades", "candles", "start-day", "last-day")
def repair_candles(spark: SparkSession, given: Arguments) -> None:
    """Recompute candles from trades for a date range."""
    trades = spark.read.schema(CAPTURE_SCHEMAS["trades"]).parquet(given.trades)
    table = candle_table(spark, given.candles)
    candle_jobs.repair_candles(trades, table, given.start_day, given.last_day)


@command("post-topic", "mentions")
def rebuild_mentions(spark: SparkSession, given: Arguments) -> None:
    """Overwrite a mention table with aggregates of the entire post topic."""
    rebuild_mention_history(given.post_topic, mention_table(spark, given.mentions))


@command("posts", "mentions", "history", "cutoff")
def rollover(spark: SparkSession, given: Arguments) -> None:
    """Move old posts and closed mention buckets from the live tables to the history tables."""
    live = PostTables(
        post_table(spark, given.posts), mention_table(spark, given.mentions)
    )
    history = PostTables(
        _open_history_table(spark, given, "posts"),
        _open_history_table(spark, given, "mentions"),
    )
    roll_over(live, history, given.cutoff)


@command("trade-topic", "root")
def quarantine_trades(spark: SparkSession, given: Arguments) -> None:
    """Split the trade topic into accepted trades and rejected records."""
    accepted = trade_jobs.accepted_trade_table(spark, f"{given.root}/accepted")
    rejected = trade_jobs.quarantine_table(spark, f"{given.root}/quarantine")
    trade_jobs.quarantine_trades(given.trade_topic, accepted, rejected)


@command("archive", "layout", "prefix", "root")
def compact_archive(spark: SparkSession, given: Arguments) -> None:
    """Rewrite the CSV archive as Parquet partitioned by trade date."""
    trade_jobs.compact_archive(
        _open_archive(given), trade_jobs.trade_history_table(spark, given.root)
    )


@command("kind", "root")
def compact_table(spark: SparkSession, given: Arguments) -> None:
    """Compact a table into one sorted layer and list its unreferenced directories."""
    table = open_table(spark, given.kind, given.root)
    table.compact()
    print(*table.unused_folders(), sep="\n")


@command("kind", "root", "store")
def export_table(spark: SparkSession, given: Arguments) -> None:
    """Export a full table to a serving store, as an initial load or after a batch job."""
    if given.store is None:
        raise SystemExit("export-table needs --store")
    given.store.load(given.kind, open_table(spark, given.kind, given.root).read())


@question("mentions", "posts", "now", "minutes", "symbol-limit", "tweet-limit")
def overview(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show the most mentioned symbols in the lookback window, and the latest posts."""
    now = given.now or datetime.now(UTC)
    lookback = timedelta(minutes=given.minutes)
    mentions = _read_stored_table(
        spark, given, "mentions", blocks_between(now - lookback)
    )
    posts = (
        _read_recent_posts(spark, given)
        if given.posts
        else _read_stored_table(spark, given, "posts")
    )
    return dashboard.overview(
        mentions, posts, now, lookback, given.symbol_limit, given.tweet_limit
    )


@question("mentions", "start", "end")
def trending(spark: SparkSession, given: Arguments) -> DataFrame:
    """Rank all symbols by mention count between two timestamps."""
    mentions = _read_stored_table(
        spark, given, "mentions", blocks_between(given.start, given.end)
    )
    return dashboard.trending_between(mentions, given.start, given.end)


@question("mentions", "symbol", "frequency")
def mention_series(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show one symbol's mentions and sentiment over time."""
    mentions = _read_stored_table(spark, given, "mentions")
    return dashboard.mention_series(mentions, given.symbol, given.frequency)


@question("candles", "mentions", "symbol", "frequency")
def price_series(spark: SparkSession, given: Arguments) -> DataFrame:
    """Show one symbol's candles with the post count for each bucket."""
    candles = _read_stored_table(spark, given, "candles")
    mentions = _read_stored_table(spark, given, "mentions")
    return dashboard.price_and_mentions(
        candles, mentions, given.symbol, given.frequency
    )


@command("name", "data", "arguments", "output")
def plan(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a predefined plan on a capture directory."""
    return all_plans()[given.name](spark, given.data, **given.arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, which validates dates, timestamps and grains before Spark starts."""
    parser = argparse.ArgumentParser(prog="tapetalk")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(function=handler)
        for option in options:
            name = option.removesuffix("?")
            overrides = {} if name == option else {"required": False}
            subparser.add_argument(f"--{name}", **_OPTIONS[name] | overrides)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tapetalk").setLevel(logging.INFO)
    result = args.function(build_session(f"tapetalk {args.function.__name__}"), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        _print_csv(result)


def _print_csv(df: DataFrame) -> None:
    """Print all rows as CSV without truncation, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    writer.writerows(string_df.toLocalIterator())


def _open_writable_table(
    spark: SparkSession, given: Arguments, kind: str
) -> AdditiveTable:
    if path := getattr(given, kind):
        table = open_table(spark, kind, path)
        return (
            MirroredTable(table, given.store.table(spark, kind))
            if given.store
            else table
        )
    if not (given.store and given.journal):
        raise SystemExit(f"give --{kind}, or --store with --journal")
    return StoreBackedTable(spark, given.store, kind, f"{given.journal}/{kind}")


def _open_batch_candle_table(spark: SparkSession, given: Arguments) -> AdditiveTable:
    # Mirroring relies on failed batches being replayed, which only streaming jobs do.
    if given.candles and given.store:
        raise SystemExit(
            "give either --candles or --store; export-table copies one to the other"
        )
    return _open_writable_table(spark, given, "candles")


def _open_history_table(spark: SparkSession, given: Arguments, kind: str) -> KeyedTable:
    return open_table(spark, kind, f"{given.history}/{kind}")


def _read_recent_posts(spark: SparkSession, given: Arguments) -> DataFrame:
    """Read only as many recent weeks of live and historical posts as the overview needs."""
    live_posts = post_table(spark, given.posts).read_last(given.tweet_limit)
    if not given.history:
        return live_posts
    return surviving_posts(
        live_posts.union(
            _open_history_table(spark, given, "posts").read_last(given.tweet_limit)
        )
    )


def _read_stored_table(
    spark: SparkSession, given: Arguments, kind: str, blocks: range | None = None
) -> DataFrame:
    if path := getattr(given, kind):
        table = open_table(spark, kind, path)
        if given.history and kind != "candles":
            return table.read_with(_open_history_table(spark, given, kind), blocks)
        return table.read(blocks)
    if given.store is None:
        raise SystemExit(f"give --{kind} or --store")
    return given.store.table(spark, kind).read()


def _run(given: Arguments) -> StreamRun:
    return StreamRun(given.checkpoint, given.interval)


def _open_archive(given: Arguments) -> NumberedArchive | PartitionedArchive:
    if given.layout == "numbered":
        return NumberedArchive(given.archive, given.prefix)
    return PartitionedArchive(given.archive)
