"""End-to-end CLI tests, from raw inputs to dashboard query results."""

from __future__ import annotations

import csv
from datetime import timedelta

import pytest

from tapetalk import cli
from tapetalk.schemas import RECORD_SCHEMA
from tests.rows import (
    at,
    make_dataframe,
    millis,
    make_topic_records,
    make_trade_message,
    values,
    write_archive_file,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_feed_to_price_series_end_to_end(spark, tmp_path, run):
    traded_at = millis(at("2024-01-01 00:30"))
    feed = [make_trade_message(T=traded_at), make_trade_message(s="CD", T=traded_at)]
    make_topic_records(spark, feed).write.parquet(f"{tmp_path}/feed")
    make_topic_records(spark, ['"ab","buy"'] * 3).write.parquet(f"{tmp_path}/talk")
    (tmp_path / "pairs.txt").write_text("ab\ncd\n")

    output_args = "--trade-topic ~/tape --quarantine ~/rejects --checkpoint ~/1"
    run(f"publish-feed --feed ~/feed --watchlist ~/pairs.txt {output_args}")
    run("archive-trades --trade-topic ~/tape --archive ~/csv --checkpoint ~/2")
    run(
        "stream-candles --archive ~/csv --candles ~/c --start-day 2024/1/1 --checkpoint ~/3"
    )
    run("rebuild-mentions --post-topic ~/talk --mentions ~/m")
    run("compact-table --kind candles --root ~/c")
    run(
        "price-series --candles ~/c --mentions ~/m --symbol ab --frequency hour --output ~/chart"
    )
    result_df = spark.read.parquet(f"{tmp_path}/chart")
    assert values(result_df) == [(at("2024-01-01"), 1.5, 1.5, 1.5, 1.5, 2.0, 3)]


def test_backfill_supports_custom_archive_file_prefix(tmp_path, run, capsys):
    write_archive_file(
        tmp_path / "old", "2024/1/1/fills.7", "AB,123.25,1,1704067200000"
    )
    run(
        "backfill-candles --archive ~/old --prefix fills --candles ~/c --start-day 2024/1/1"
    )
    run("price-series --candles ~/c --mentions ~/m --symbol AB --frequency year")
    assert "123.25" in capsys.readouterr().out


def test_jobs_populate_serving_store_and_queries_print_untruncated_results(
    spark, tmp_path, run, capsys
):
    store_args = '--store {"format":"orc","path":"~/store/{table}"}'
    start, long_text = at("2024-01-01"), "buy " * 99
    records = [(n, start + timedelta(minutes=n), b'"ab","first"') for n in range(150)]
    for batch in (records, [(150, records[-1][1], f'"ab","{long_text}"'.encode())]):
        make_dataframe(spark, RECORD_SCHEMA, batch).write.parquet(
            f"{tmp_path}/talk", mode="append"
        )
        output_args = "--posts ~/p --mentions ~/m --checkpoint ~/1"
        run(
            f"stream-posts --post-topic ~/talk --position earliest {output_args} {store_args}"
        )
    write_archive_file(
        tmp_path / "old", "2024/1/1/tradeData.7", f"AB,5,1,{millis(start)}"
    )
    run("backfill-candles --archive ~/old --candles ~/c --start-day 2024/1/1")
    run(f"export-table --kind candles --root ~/c {store_args}")

    def run_query(query):
        run(f"{query} {store_args}")
        return list(csv.DictReader(capsys.readouterr().out.splitlines()))

    series = run_query("mention-series --symbol ab --frequency minute")
    assert [row["tweet_count"] for row in series] == ["1"] * 149 + ["2"]
    (daily_row,) = run_query("price-series --symbol ab --frequency day")
    assert (daily_row["close"], daily_row["tweet_count"]) == ("5.0", "151")
    for posts_args in ("", "--posts ~/p"):
        latest_posts = run_query(f"overview --tweet-limit 2 {posts_args}")
        assert [row["content"] for row in latest_posts] == [long_text, "first"]


def test_jobs_support_store_as_only_sink(spark, tmp_path, run, capsys):
    store_args = (
        '--store {"format":"json","path":"~/store/{table}","candles":{"path":"~/bars"}}'
    )
    make_topic_records(spark, ['"ab","buy"'] * 3).write.parquet(f"{tmp_path}/talk")
    write_archive_file(tmp_path / "old", "2024/1/1/tradeData.7", "AB,5,1,1704067200000")
    for _ in range(2):
        run(
            f"backfill-candles --archive ~/old --start-day 2024/1/1 {store_args} --journal ~/j"
        )
        source_args = "--post-topic ~/talk --position earliest --checkpoint ~/1"
        run(f"stream-posts {source_args} {store_args} --journal ~/j")
    run(f"price-series --symbol ab --frequency day {store_args}")
    (daily_row,) = csv.DictReader(capsys.readouterr().out.splitlines())
    assert (daily_row["volume"], daily_row["tweet_count"]) == ("1.0", "3")
    assert list((tmp_path / "bars").glob("*.json"))


def test_queries_include_rolled_over_rows_with_history_option(
    spark, tmp_path, run, capsys
):
    records = [
        (n, at("2024-01-01") + timedelta(days=n), b'"ab","buy"') for n in (0, 1, 30)
    ]
    make_dataframe(spark, RECORD_SCHEMA, records).write.parquet(f"{tmp_path}/talk")
    live_table_args = "--posts ~/p --mentions ~/m"
    run(
        f"stream-posts --post-topic ~/talk --position earliest {live_table_args} --checkpoint ~/1"
    )
    run(f"rollover {live_table_args} --history ~/h --cutoff 2024-01-02T00:00:00.0Z")
    series_query = "mention-series --mentions ~/m --symbol ab --frequency day"
    for query in (series_query, f"overview {live_table_args}"):
        for history_args, expected_count in [("", 2), ("--history ~/h", 3)]:
            run(f"{query} {history_args}")
            assert (
                len(list(csv.DictReader(capsys.readouterr().out.splitlines())))
                == expected_count
            )


def test_plan_accepts_json_arguments(spark, tmp_path, captures, run):
    data_dir = f"{captures}/sf0.001"
    run(
        f'plan --name latest_posts --data {data_dir} --arguments {{"limit":3}} --output ~/out'
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


@pytest.mark.parametrize(
    "line",
    [
        "backfill-candles --archive ~/a --candles ~/c",
        "backfill-candles --archive ~/a --candles ~/c --start-day 2024-01-01",
        "backfill-candles --archive ~/a --start-day 2024/1/1",
        "trending --mentions ~/m --start 2024-01-01 --end 2024-01-02T00:00:00.0Z",
        "mention-series --mentions ~/m --symbol ab --frequency daily",
        "overview --mentions ~/m --posts ~/p --symbol-limit ten",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
