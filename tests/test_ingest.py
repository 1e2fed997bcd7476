"""Tests for raw input parsing. The malformed payloads are synthetic."""

from __future__ import annotations

from tapetalk.operators import ingest
from tapetalk.schemas import CAPTURE_SCHEMAS, TRADE_FIELDS
from tests.rows import (
    at,
    make_dataframe,
    make_topic_records,
    sorted_values,
    make_trade_message,
    trades,
    values,
)


def test_trade_messages_require_eleven_keys_and_valid_fields(spark):
    valid = [
        make_trade_message(s="ab"),
        make_trade_message(p=1.5, q=2, M={"p": "9", "extra": 1}),
    ]
    invalid = [
        make_trade_message(without="M"),
        make_trade_message(X=1),
        make_trade_message(without="p", P="1.5"),
        make_trade_message(T="1736400000123"),
        make_trade_message(s=5),
        make_trade_message(q="NaN"),
        make_trade_message()[:-1],
        make_trade_message() + " x",
        '{"result":null,"id":1}',
        "not json",
        None,
    ]
    parsed = ingest.parse_feed_messages(make_topic_records(spark, valid + invalid))
    trade = ("AB", 1.5, 2.0, at("2025-01-09 05:20:00.123"), 7)
    assert sorted_values(parsed, "seq", *TRADE_FIELDS, "trade_number") == [
        (0, *trade),
        (1, *trade),
    ]


def test_validation_reports_first_failure_reason(spark):
    reasons = {
        "ab,-1e2,.5,0": None,
        None: "null_payload",
        "": "field_count",
        ",x,1,5,": "field_count",
        ",x,1,5": "empty_symbol",
        "Symbol,Price,Quantity,Trade time": "bad_price",
        "AB,1e999,1,5": "bad_price",
        b"AB,1,\xff,x": "bad_quantity",
        "AB,1,1,1736400000123000": "bad_time",
        "AB,1,1,5\n": "bad_time",
    }
    validated = ingest.validate_trade_records(make_topic_records(spark, reasons))
    assert sorted_values(validated, "seq", "reason") == list(
        enumerate(reasons.values())
    )


def test_encoding_round_trip_preserves_precision(spark):
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 123456789.123456789]
    original = trades(
        spark, [("AB", x, x, at("2025-01-09 05:20:00.123")) for x in amounts]
    )
    encoded = ingest.encode_trade_records(
        original.selectExpr("*", "trade_time AS record_time")
    )
    assert sorted_values(
        ingest.parse_trade_records(encoded), *original.columns
    ) == values(original)


def test_post_envelopes_are_not_parsed_as_csv(spark):
    payloads = ['"AB","a","b"', '"ab",""', '" ab","x\n\\"y"', b'"ab","\xff"']
    payloads += ['"ab","x"\n', '"","x"', '"ab","', "junk", None]
    parsed = ingest.parse_post_records(make_topic_records(spark, payloads))
    assert sorted_values(parsed, "seq", "symbol", "content") == [
        (0, "ab", 'a","b'),
        (1, "ab", ""),
        (2, " ab", 'x\n\\"y'),
        (3, "ab", "\N{REPLACEMENT CHARACTER}"),
    ]


def test_watchlist_limit_applies_before_deduplication(spark):
    watchlist = make_dataframe(
        spark,
        CAPTURE_SCHEMAS["watchlist"],
        [(9, "ef"), (1, "ab"), (2, "AB"), (3, "Cd")],
    )
    symbols = ["AB", "CD", "EF", "GH"]
    trades_df = trades(
        spark, [(symbol, 1.0, 1.0, at("2025-01-01")) for symbol in symbols]
    )
    assert sorted_values(
        ingest.filter_by_watchlist(trades_df, watchlist, 2), "symbol"
    ) == [("AB",)]
    assert ingest.filter_by_watchlist(trades_df, watchlist).count() == 3
