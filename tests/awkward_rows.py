"""Edge-case rows for every rule. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapetalk.schemas import CAPTURE_SCHEMAS
from tests.rows import as_bytes, at, millis, make_trade_message

NEW_YEAR = at("2025-01-01")
T = millis(NEW_YEAR)
MINUTE_MS, HOUR_MS = 60_000, 3_600_000

# Symbols that expose sorting, quoting and trimming bugs.
SYMBOLS = [" EDGE", "édge", 'ED"GE', "ED'GE\\", "Ａ", "\U0001f600", "#EDGE", "null"]

TRADE_LINES = [
    *(f"{symbol},1.5,2,{T}" for symbol in SYMBOLS),
    *(
        f"EDGE,{price},1,{T}"
        for price in ["+1", "-2.", ".5", "1e3", "1E-3", "0", "-0", "01.50"]
    ),
    *(
        f"EDGE,{price},1,{T}"
        for price in ["1e999", " 1", "1 ", "1d", "0x1p3", ".", "١", '"1"']
    ),
    *(
        f"EDGE,1,1,{time}"
        for time in ["0", "9999999999999", "10000000000000", "+5", "5.0", "5\r"]
    ),
    f"EDGE,1,1,{T},",
    f'"A,B",1,1,{T}',
    ",,,",
    "," * 30_000,
]


def _trades() -> list[tuple]:
    def make_trade(symbol, price, quantity, time, delay_ms=0):
        return (
            symbol,
            price,
            quantity,
            time,
            NEW_YEAR + timedelta(milliseconds=time - T + delay_ms),
        )

    rows = [
        *(make_trade(symbol, 1.5, 2.0, T) for symbol in [*SYMBOLS, ""]),
        *(
            make_trade("edge", price, 1.0, T + 5)
            for price in [-1.0, 0.0, nan, inf, -inf, None]
        ),
        *(
            ("EDGE", 1.0, 1.0, time, NEW_YEAR)
            for time in [-1, 10**13, 2**63 - 1, -(2**63), None]
        ),
        *(
            make_trade("EDGE", 7.0, 0.25, T + offset)
            for offset in [-1, 0, 59_999, 60_000, 300_000]
        ),
        *(
            make_trade("EDGE", 8.0, 1.0, T, delay)
            for delay in [-HOUR_MS, 659_999, 660_000]
        ),
        make_trade("EARLY", 2.0, 1.0, T + 9000 * HOUR_MS, -9000 * HOUR_MS),
        ("ANCIENT", 2.0, 1.0, 0, NEW_YEAR),
        make_trade("WHALE", 1.0, 1e15, T),
        make_trade("WHALE", 1.0, 1e-6, T + 2 * MINUTE_MS),
        *(make_trade("PEGGED", 0.1, 1.0, T + hour * HOUR_MS) for hour in range(30)),
        *(
            make_trade("EDGE", 9.0, 1.0, T + minute * MINUTE_MS)
            for minute in [1439, 1440, 1441]
        ),
    ]
    rows_with_seq = [(9 * 10**10 + seq, *row) for seq, row in enumerate(rows)]
    boundary_seqs = [-(2**63), -1, 0, 2**41, 2**47 - 1, 2**47, 2**63 - 1]
    tied_trades = [
        (seq, *make_trade("TIED", 10.0 - n % 4, 1.0, T))
        for n, seq in enumerate(boundary_seqs)
    ]
    return [*rows_with_seq, *tied_trades, *[tied_trades[2]] * 150]


def _build_posts() -> list[tuple]:
    contents = [
        "",
        "stop",
        "BUY",
        "software",
        "rug  pull :)",
        "#a#A_1 #é $a1$B $1x",
        "Kelvin top",
    ]
    contents += [" ".join(f"$tag{n}" for n in range(140)), "x " * 20_000 + "sell"]
    offsets = [-1, 0, 1, 60_000_000, 660_000_000, 1_260_000_001]
    rows = [
        *((symbol, NEW_YEAR, "buy", 1) for symbol in [*SYMBOLS, ""]),
        *(("Edge", NEW_YEAR, content, 5) for content in contents),
        *(
            (symbol, NEW_YEAR + timedelta(microseconds=offset), "sell $tied $whale", -1)
            for symbol in ["edge", "tied", "whale"]
            for offset in offsets
        ),
        ("ancient", at("1969-12-31 23:59:59.999999"), "long ago", None),
        *(
            ("edge", at(time), "up", 0)
            for time in ["2025-01-08 00:00:45", "2025-01-14 23:30:59"]
        ),
    ]
    rows_with_seq = [(9 * 10**10 + seq, *row) for seq, row in enumerate(rows)]
    return [*rows_with_seq, *[rows_with_seq[0]] * 40]


def _build_feed_messages() -> list[str | None]:
    valid_message = make_trade_message(s="zorvqDOLQ")
    return [
        valid_message,
        f" \n{valid_message}\t",
        *(f"{valid_message}{suffix}" for suffix in [" x", "]", valid_message, ",1"]),
        f"[{valid_message}]",
        valid_message.replace('"', "'"),
        *(make_trade_message(s=symbol) for symbol in [*SYMBOLS, "", 5, None, ["A"]]),
        *(
            make_trade_message(p=p)
            for p in [1, -0.5, 1e-9, 1e300, "1e999", " 1", True, {"p": 1}]
        ),
        *(make_trade_message(T=time) for time in [0, -1, 10**13, 1.0, "5", 10**30]),
        *(
            make_trade_message(t=trade_id)
            for trade_id in [0, 10**18 - 1, 10**18, -3, "20", 30.0, None]
        ),
        make_trade_message(without="p", P="1"),
        make_trade_message(without="T", x={"T": 5}),
    ]


def _build_archive_lines() -> list[tuple]:
    valid_lines = [f"EDGE,1.0,1,{T}"]
    files = {
        "2025/1/9/tradeData.1736424000": valid_lines,
        "2025/1/9/tradeData.1736424001": TRADE_LINES,
        "2025/1/9/tradeData.999": valid_lines * 2,
        "2025/1/9/tradeData.999999999999999999": ["Symbol,Price,Quantity,Trade time"],
        "2025/1/9/tradeData.1000000000000000000": valid_lines,
        "2025/1/9/tradeData.1736424002.tmp": valid_lines,
        "2025/1/9/tradeData.17.3": valid_lines,
        "2025/01/9/tradeData.1736424003": valid_lines,
        "2025/2/30/tradeData.1736424004": valid_lines,
        "2025/1/9/deeper/tradeData.1736424005": valid_lines,
        "../../../tradeData.1736424006": valid_lines,
        "2024/2/29/tradeData.999": valid_lines,
    }
    return [
        (f"/tradeData/{name}", line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def _build_requests() -> list[tuple]:
    end = "2025-01-14T23:59:59.999999Z"
    starts = [
        *(
            f"2025-01-01T00:00:00.0{offset}"
            for offset in ["Z", "z", "Z\n", "+18:00", "-18:01", ""]
        ),
        *(
            f"2025-01-01T{time}Z"
            for time in ["24:00:00.0", "23:59:60.0", "00:00:00", "0:0:0.0"]
        ),
        *(
            f"{day}T00:00:00.0Z"
            for day in ["2025-02-29", "2024-02-29", "0000-01-01", "1600-01-01"]
        ),
        "2025-01-01T00:00:30.000001Z",
        "2025-01-01T00:00:30.0Z",
        "",
        end,
    ]
    rows = [("trending", None, None, start, end) for start in starts]
    rows.append(
        ("trending", "x", "x", "1969-12-31T23:00:00.0Z", "2200-01-01T00:00:00.0Z")
    )
    series = [(" eDge ", "minute"), ("\tedge", "day"), ("edge", "Day"), (" ", "")]
    rows += [
        (route, symbol, frequency, None, None)
        for route in ["mentions", "prices"]
        for symbol, frequency in series
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Return the edge-case rows for each table, in the column order of its declared schema."""
    post_payloads = [
        '"Edge",""',
        '"edge","a","b"',
        '"","x"',
        '"edge","x"\n',
        '"edge","',
        '"é\n","\\"',
    ]
    post_payloads += [b'"edge","bad \xff\xc3 bytes \xed\xa0\x80"', b'"\xf0\x9f","buy"']
    trade_payloads = [
        *TRADE_LINES,
        f"ED\nGE,1,1,{T}",
        f"ED\r\nGE\r,1,1,{T}",
        b"ED\xffGE,1,1,5",
    ]

    def to_records(payloads):
        return [
            (9 * 10**10 + n, NEW_YEAR, payload) for n, payload in enumerate(payloads)
        ]

    return {
        "trades": _trades(),
        "posts": _build_posts(),
        "feed_messages": to_records(_build_feed_messages()),
        "trade_records": to_records(map(as_bytes, trade_payloads)),
        "post_records": to_records(map(as_bytes, post_payloads)),
        "archive_lines": _build_archive_lines(),
        "stored_posts": [("edge", NEW_YEAR, "old"), ("Edge", at("2030-01-01"), None)],
        "stored_candles": [
            ("EDGE", "minute", NEW_YEAR, 5.0, 5.0, 5.0, 5.0, 1.0, T, T + 59_999),
            (
                "EDGE",
                "hour",
                NEW_YEAR,
                nan,
                inf,
                -inf,
                None,
                nan,
                T - 1,
                T + 10 * HOUR_MS,
            ),
            ("EDGE", "day", NEW_YEAR, 5.0, 5.0, 5.0, 5.0, 1.0, T + 1, T + 24 * HOUR_MS),
            ("EDGE", "month", NEW_YEAR, 5.0, 5.0, 5.0, 5.0, None, None, None),
            ("EDGE", "day", at("2024-12-31"), 5.0, 6.0, 7.5, 5.0, 1.0, None, None),
            ("edge", "", NEW_YEAR, nan, nan, inf, None, -inf, None, 5),
        ],
        "stored_mentions": [
            *((symbol, "minute", NEW_YEAR, 3, -1) for symbol in SYMBOLS),
            ("edge", "minute", NEW_YEAR, None, None),
            ("Edge", "minute", NEW_YEAR, 2**31 - 1, 1),
            ("Edge", "minute", at("2025-01-01 00:00:30"), 2**31 - 1, 1),
            ("edge", "minute", at("1969-12-31 23:30"), 1, 1),
            ("edge", "minute", at("2030-01-01"), 500, None),
            ("edge", "Minute", NEW_YEAR, None, 1),
        ],
        "dashboard_requests": _build_requests(),
        "watchlist": [
            (1000, "pegged"),
            (1001, "Edge"),
            (1002, "tied"),
            (1003, "ancient"),
        ],
        "pair_listings": [
            ("EDGE", "ED", "GE"),
            ("TIED", "ED", "DOLQ"),
            ("WHALE", "ED", "DOLQ"),
            ("PEGGED", "GE", "DOLQ"),
            ("EARLY", "DOLQ", "DOLQ"),
            ("ANCIENT", "GE", "ge"),
        ],
    }


def write_edge_case_capture(source_dir: str, target_dir: Path) -> None:
    """Copy the capture in `source_dir` to `target_dir`, appending the edge-case rows."""
    for name, rows in build_edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        columns = [column.split()[0] for column in CAPTURE_SCHEMAS[name].split(", ")]
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
