"""Tests for reports, using small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta

from tapetalk.operators import market, reactions, requests
from tapetalk.schemas import CAPTURE_SCHEMAS, MENTION_SCHEMA
from tests.rows import at, make_dataframe, posts, sorted_values, trades


def minute(offset: float):
    return at("2025-01-09") + timedelta(minutes=offset)


def test_outliers_deviate_over_ten_percent_from_hourly_median_and_require_five_trades(
    spark,
):
    active_hour_rows = [
        ("AB", price, 1.0, minute(1))
        for price in (89.0, 91.0, 99.0, 101.0, 109.0, 500.0)
    ]
    sparse_hour_rows = [
        ("AB", price, 1.0, minute(60)) for price in (100.0, 100.0, 100.0, 500.0)
    ]
    outliers_df = market.find_price_outliers(
        trades(spark, active_hour_rows + sparse_hour_rows)
    )
    assert sorted_values(outliers_df, "price", "median_price") == [
        (89, 100),
        (500, 100),
    ]


def test_max_drawdown_is_relative_and_picks_earliest_on_tie(spark):
    prices = [4.0, 8.0, 8.0, 2.0, 100.0, 50.0, 25.0]
    rows = [("AB", price, 1.0, minute(45 * n)) for n, price in enumerate(prices)]
    rows += [("UP", 1.0, 1.0, minute(0)), ("UP", 2.0, 1.0, minute(1))]
    assert sorted_values(market.max_drawdown(trades(spark, rows))) == [
        ("AB", 0.75, 8, minute(45), 2, minute(135)),
        ("UP", 0, 1, minute(0), 1, minute(0)),
    ]


def test_windows_around_post_include_start_and_exclude_end(spark):
    rows = [
        ("AB", 1.0, 10.0**n, minute(offset))
        for n, offset in enumerate([4.9, 5, 9.9, 10, 14.9, 15])
    ]
    posts_df = posts(spark, [("ab", minute(10), ""), ("cd", minute(10), "")])
    activity_df = reactions.trading_around_posts(posts_df, trades(spark, rows))
    columns = "symbol", "trades_before", "volume_before", "trades_after", "volume_after"
    assert sorted_values(activity_df, *columns) == [
        ("AB", 2, 110, 2, 11_000),
        ("CD", 0, 0, 0, 0),
    ]


def test_price_impact_requires_prior_trade_and_trade_within_horizon(spark):
    rows = [
        ("AB", price, 1.0, minute(offset))
        for offset, price in [(1, 10.0), (6, 20.0), (50, 5.0)]
    ]
    posts_df = posts(spark, [("ab", minute(offset), "buy") for offset in (0, 1, 7, 50)])
    impact_df = reactions.compute_post_price_impact(
        posts_df, trades(spark, rows), [5, 60]
    )
    assert sorted_values(impact_df) == [
        ("AB", 1, 5, 1, 1, 2.0),
        ("AB", 1, 60, 2, 0, (0.5 + 0.25) / 2),
    ]


def test_trending_requests_filter_on_bucket_start_and_break_ties_by_symbol(spark):
    counts = [
        ("ab", 0, 100, 1),
        ("ab", 1, 2, -1),
        ("cd", 700, 1, 1),
        ("cd", 1440, 1, -1),
    ]
    rows = [
        (symbol, "minute", minute(offset), *totals)
        for symbol, offset, *totals in counts
    ]
    mentions_df = make_dataframe(
        spark, MENTION_SCHEMA, [*rows, ("ef", "hour", minute(60), 9, 9)]
    )
    request_rows = [
        (
            1,
            "trending",
            None,
            None,
            "2025-01-09T01:00:30.0+01:00",
            "2025-01-10T00:00:00.0Z",
        ),
        (2, "trending", None, None, "2025-01-09T00:00:00.0Z", "2025-01-09T23:59:59.9Z"),
        (3, "trending", None, None, "2025-01-10T00:00:00.0Z", "2025-01-09T00:00:00.0Z"),
    ]
    requests_df = make_dataframe(
        spark, CAPTURE_SCHEMAS["dashboard_requests"], request_rows
    )
    assert sorted_values(
        requests.process_trending_requests(requests_df, mentions_df)
    ) == [
        (1, 1, "ab", 2, -1, "#FF5C5C"),
        (1, 2, "cd", 2, 0, "#5C5CFF"),
        (2, 1, "ab", 102, 0, "#5C5CFF"),
        (2, 2, "cd", 1, 1, "#5CFF5C"),
    ]
