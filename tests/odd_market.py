"""Generate a small market dataset with edge cases in every input table.

All tickers, companies and malformed records are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import LANDED_TABLES, create_arrow_table

NAN, INFINITY = float("nan"), float("inf")

# The last two tickers sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    "abc",
    "ABC",
    "D.B",
    "E-U",
    'Q"T',
    " PAD",
    "back\\slash",
    "line\nbreak",
    "null",
    "Ａ",
    "\U0001d400",
]
TICKERS = EDGE_CASE_TICKERS + [f"T{i:03}" for i in range(125)]
FEED_TICKERS = TICKERS + ["A,B", "", "ABC ", "UNLISTED"]

_WEEKDAYS = [
    day
    for day in (date(2024, 2, 26) + timedelta(days=n) for n in range(143))
    if day.weekday() < 5
]
PANEL_DATES = [day for day in _WEEKDAYS if day <= date(2024, 6, 28)]
QUOTE_DATES = [day for day in _WEEKDAYS if day >= date(2024, 5, 28)] + [
    date(2024, 7, 6)
]
CONSTITUENT_RUN_DATES = [
    date(2024, 5, 1),
    date(2024, 6, 12),
    date(2024, 7, 3),
    date(2024, 7, 10),
    date(2024, 7, 17),
]

SECTORS = ["Energy", "Finance", "energy", "Unknown", "Santé"]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "17",
    "<html>Try later</html>",
    '{"marketCap": 5',
    '{"marketCap": 5} trailing',
    '{"marketCap": 5}{"marketCap": 6}',
    '{"marketCap": 5},{"marketCap": 6}',
    '{"marketCap": 5}]',
    '[{"marketCap": 5}]',
    "{'marketCap': 5}",
    '{"marketcap": 5, "Sector": "Energy"}',
    '{"error": {"marketCap": 5, "sector": "Energy"}}',
    '{"marketCap": "5000", "sharesOutstanding": "7"}',
    '{"marketCap": 5000.0, "sharesOutstanding": 7.5}',
    '{"marketCap": 5e3, "shortName": 12, "sector": ["Energy"]}',
    '{"marketCap": 9223372036854775808, "sector": ""}',
    '{"marketCap": true, "sharesOutstanding": -4}',
    '{"marketCap": null, "shortName": null, "sector": null}',
    '{"marketCap": 0, "sharesOutstanding": 0, "shortName": "Zero", "sector": "Energy"}',
    ' {"marketCap": -5000, "shortName": " Caf\\u00e9, \\"Ltd\\" "}\n',
]

MALFORMED_LINES = [
    None,
    "",
    "Date",
    "2023-12-01,T001,1,1,1,1,1",
    "2023-12-01,T001,1,1,1,1,1,1,",
    "2023-11-31,T001,1,1,1,1,1,1",
    "2023-12-1,T001,1,1,1,1,1,1",
    "12/01/2023,T001,1,1,1,1,1,1",
    " 2023-12-01,T001,1,1,1,1,1,1",
    "2023-12-01\n,T001,1,1,1,1,1,1",
    "2023-12-01,,1,1,1,1,1,1",
]
EDGE_CASE_CLOSES = [
    "",
    "NaN",
    "nan",
    "N/A",
    "$5",
    "5.",
    ".5",
    "+5",
    "-5",
    "1e3",
    "5d",
    "5\n",
    "٥",
    "007.50",
    " 5",
]


def _arrival_timestamp(day: date, hours: int) -> datetime:
    return datetime.combine(day, time(), timezone.utc) + timedelta(hours=hours)


def _sample_with_edge_cases(rng: random.Random, typical_value, *edge_cases):
    return rng.choices([typical_value, *edge_cases], [50] + [1] * len(edge_cases))[0]


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_market_data(rng: random.Random) -> list[tuple]:
    rows = []
    for i, ticker in enumerate(TICKERS):
        base_price = rng.uniform(5, 200)
        shares = rng.randrange(1, 40)
        stale_probability = 1 if i == 20 else 0.8 if i % 17 == 0 else 0
        for day in PANEL_DATES[: 30 if i % 29 == 28 else None]:
            if rng.random() >= stale_probability:
                base_price *= 1 + rng.gauss(0, 0.03)
            price = rng.choices(
                [round(base_price, 2), None, 0.0, -3.5, round(base_price * 10, 2)],
                [200, 2, 1, 1, 1],
            )[0]
            # Round market caps coarsely to produce frequent ties, including at the index cutoff rank.
            market_cap = rng.choices(
                [round(base_price * shares / 100) * 1e8, None, 0.0, -1e6],
                [100, 2, 1, 1],
            )[0]
            if rng.random() > 0.02:
                rows.append((ticker, day, price, market_cap))

    overrides_by_date = {
        date(2024, 3, 12): [("T001", 1.00, 5.0), ("T002", 1.01, None)],
        date(2024, 3, 29): [("T001", 8.0, None), ("T002", 9.0, -1.0)],
        date(2024, 4, 1): [("T001", None, 5.0), ("T002", None, 6.0)],
        date(2024, 6, 5): [("T001", 2.5, 5.0), ("T002", -2.5, 5.0)],
        date(2024, 6, 6): [("T001", -1.00, 5.0), ("T002", -1.01, 5.0)],
    }
    rows = [row for row in rows if row[1] not in overrides_by_date]
    rows += [
        (ticker, day, price, market_cap)
        for day, overrides in overrides_by_date.items()
        for ticker, price, market_cap in overrides
    ]
    rng.shuffle(rows)
    return rows


def _generate_market_updates(rng: random.Random) -> list[tuple]:
    trade_dates = [
        PANEL_DATES[0],
        date(2024, 3, 12),
        date(2024, 3, 16),
        date(2024, 6, 27),
        date(2024, 7, 1),
    ]
    rows = [
        (
            update_id,
            rng.choice(TICKERS + ["NEW"]),
            rng.choice(trade_dates),
            rng.choice([None, 0.0, round(rng.uniform(1, 99), 2)]),
            rng.choice([None, 1e8, 5e9, 9e9]),
            _arrival_timestamp(date(2024, 7, 1), rng.randrange(100)),
        )
        for update_id in range(-50, 550)
    ]
    return _add_duplicates(rng, rows)


def _generate_daily_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    quote_ids = iter(rng.sample(range(-20_000, 20_000), 30_000))
    for ticker in [*FEED_TICKERS[1:], None]:
        base_price = rng.uniform(5, 200)
        for day in [*QUOTE_DATES, None]:
            for _ in range(40 if ticker == "T000" else rng.choice([0, 1, 1, 2, 3])):
                price = round(base_price * rng.uniform(0.93, 1.07), 3)
                close = _sample_with_edge_cases(
                    rng,
                    price,
                    2.675,
                    0.125,
                    0.0,
                    -1.005,
                    None,
                    NAN,
                    INFINITY,
                    -INFINITY,
                )
                high, low = (
                    _sample_with_edge_cases(
                        rng, price * k, price / k, None, NAN, INFINITY
                    )
                    for k in (1.1, 0.9)
                )
                arrival_time = _arrival_timestamp(
                    day or QUOTE_DATES[0], rng.choice([-3, 21, 21, 23, 24, 24 * 9])
                )
                volume = _sample_with_edge_cases(rng, 100, 0, -1, None)
                rows.append(
                    (
                        next(quote_ids),
                        ticker,
                        day,
                        price,
                        high,
                        low,
                        close,
                        close,
                        volume,
                        arrival_time,
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_company_snapshots(rng: random.Random) -> list[tuple]:
    rows = []
    for run_date in CONSTITUENT_RUN_DATES:
        for i, ticker in enumerate(FEED_TICKERS):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3])):
                sector = (
                    SECTORS[i % len(SECTORS)]
                    if rng.random() < 0.9
                    else rng.choice(SECTORS)
                )
                fields = {
                    "shortName": f"{ticker} {rng.choices(['Corp', 'Group'], [5, 1])[0]}",
                    "sector": sector,
                    "longBusinessSummary": f"It works in {sector}.",
                    "marketCap": rng.randrange(1, 60) * 10**8,
                    "sharesOutstanding": rng.randrange(1, 5) * 10**6,
                }
                payload = json.dumps(
                    {key: value for key, value in fields.items() if rng.random() < 0.95}
                )
                payload = (
                    payload if rng.random() < 0.8 else rng.choice(MALFORMED_PAYLOADS)
                )
                rows.append(
                    (
                        len(rows),
                        ticker,
                        run_date,
                        _arrival_timestamp(run_date, 6),
                        payload,
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_constituents(rng: random.Random) -> list[dict]:
    rows = [
        {
            "symbol": symbol,
            "run_date": run_date,
            "security_name": 'Made, "Up"\nInc',
            "registry_id": (
                rng.choices([i // 2, i // 2 + 1, None], [8, 2, 1])[0]
                if i % 13
                else None
            ),
        }
        for run_date in CONSTITUENT_RUN_DATES
        for i, symbol in enumerate([*FEED_TICKERS[:-1], None, "NO_LOOKUP"])
        if rng.random() < 0.95
    ]
    return _add_duplicates(
        rng, rows + [{"symbol": None, "run_date": date(2024, 5, 22)}]
    )


def _generate_quote_lines(rng: random.Random) -> list[tuple]:
    lines = ["Date,Ticker,Open,High,Low,Close,Adj Close,Volume", *MALFORMED_LINES] + [
        f"{day},{ticker},x,,,{close},,"
        for day in ("2023-11-28", "2023-11-29", "2023-12-28", "2023-12-29")
        for ticker in ("T001", "t001", " PAD", "UNLISTED")
        for close in [*EDGE_CASE_CLOSES, f"{rng.uniform(1, 99):.3f}"]
    ]
    return [
        (i, "archive.csv", i + 1, line) for i, line in enumerate(lines + lines[-3:])
    ]


def _generate_wide_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    fields = ["Close", "Close", "close", "Adj Close", None]
    for download_id in range(6):
        headers = [
            {
                "ticker": rng.choice([*EDGE_CASE_TICKERS, "", None]),
                "field": rng.choice(fields),
            }
            for _ in range(30)
        ]
        for day in PANEL_DATES[:6]:
            num_cells = rng.choice([0, 12, 31, 40])
            cells = [
                rng.choice([None, NAN, INFINITY, 0.0, -1.0, rng.random()])
                for _ in range(num_cells)
            ]
            rows.append(
                (
                    download_id,
                    day,
                    [*headers, None],
                    cells if rng.random() < 0.9 else None,
                )
            )
    return _add_duplicates(rng, rows)


def _generate_stocks(_: random.Random) -> list[tuple]:
    return [
        ("ABC", "Old name", "Energy"),
        ("abc", None, ""),
        ("T001", "", None),
        ("GONE", "Gone", "Finance"),
    ]


_ROW_GENERATORS = {
    "constituents": _generate_constituents,
    "company_snapshots": _generate_company_snapshots,
    "daily_quotes": _generate_daily_quotes,
    "quote_lines": _generate_quote_lines,
    "wide_quotes": _generate_wide_quotes,
    "stocks": _generate_stocks,
    "market_data": _generate_market_data,
    "market_updates": _generate_market_updates,
}


def generate_edge_case_rows(table_name: str) -> list:
    return _ROW_GENERATORS[table_name](random.Random(table_name))


def write_tables(output_dir: Path, **records_by_table: list) -> str:
    """Write every landed table to ``output_dir`` as Parquet, leaving unspecified tables empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in LANDED_TABLES:
        pq.write_table(
            create_arrow_table(spec.ddl, records_by_table.get(spec.name, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        **{
            table_name: generate_edge_case_rows(table_name)
            for table_name in _ROW_GENERATORS
        },
    )
