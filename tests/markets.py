"""Builders for small market test datasets. All codes, prices, portfolios and corrupted files are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from factorloom.schemas import BAR_HEADERS, BAR_MEASURES, MARKET_TABLES

# Codes that need quoting in CSV, that must not be trimmed or truncated, or that sort differently in UTF-16.
EDGE_CASE_CODES = [
    "a,b\"c'd",
    " 00042 ",
    "LONGCODE123",
    "line\nbreak",
    "～～～～～～",
    "𝄞𝄞𝄞𝄞𝄞𝄞",
    "股票",
    "",
]
REGULAR_CODES = [f"{number:06d}" for number in range(1, 19)]
TWINS = ("000001", "000002")
FLAT = "000003"
LATE = "000004"
DELISTED = "000005"
POLLED = "000006"
DIVIDEND_STOCK_CODE = "000007"
SATURDAY = date(2025, 1, 11)

_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]


def get_weekdays(start: date, end: date) -> list[date]:
    """Return the weekdays (Monday to Friday) from start to end, inclusive."""
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def write_market(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the market tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in MARKET_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate eight months of data for 26 stocks, covering every data quality issue the tables may contain."""
    rng = random.Random(seed)
    days = get_weekdays(date(2024, 9, 16), date(2025, 5, 30))
    bars, valuations = _make_stock_history(rng, days)
    tables = {
        "stock_daily": _simulate_delivery(rng, bars),
        "valuation": _simulate_delivery(rng, valuations),
        "index_daily": _simulate_delivery(rng, _make_index_rows(rng, days)),
        "index_constituents": _make_index_members(rng),
        "stock_profile": [
            {
                "ts_code": code,
                "industry": ["steel", "steel", "Steel", "steel", None][i % 5],
            }
            for i, code in enumerate(REGULAR_CODES[:-1] + EDGE_CASE_CODES)
        ],
        "portfolio_targets": _make_portfolios(rng, days),
        "provider_files": _make_provider_files(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_fetch_time(day: date, offset_hours: float = 0) -> datetime:
    return datetime.combine(day, time(17)) + timedelta(hours=offset_hours)


def _make_bar(rng: random.Random, prev_close: float, close: float) -> dict:
    open_price = round(prev_close * rng.uniform(0.99, 1.01), 2)
    volume = rng.randrange(1000, 90_000)
    high = max(open_price, close) + 0.05
    low = min(open_price, close) - 0.05
    change = close - prev_close
    measures = (
        open_price,
        close,
        high,
        low,
        volume,
        close * volume * 100,
        (high - low) / prev_close * 100,
        change / prev_close * 100,
    )
    return dict(zip(BAR_MEASURES, (*measures, change, volume / 10_000)))


def _make_stock_history(
    rng: random.Random, days: list[date]
) -> tuple[list[dict], list[dict]]:
    market_returns = {day: rng.gauss(0, 0.02) for day in [*days, SATURDAY]}
    trading_days_by_code = {
        LATE: days[40:],
        DELISTED: days[:90],
        POLLED: sorted([*days, SATURDAY]),
    }
    bars, valuations = [], []
    for stock_number, code in enumerate(REGULAR_CODES + EDGE_CASE_CODES):
        stock_rng = random.Random(rng.random() if code not in TWINS else 0)
        close, volatility = stock_rng.uniform(10, 60), (
            0.005 if code in TWINS else 0.006 + 0.0012 * stock_number
        )
        for day in trading_days_by_code.get(code, days):
            prev_close = close
            close = (
                close
                if code == FLAT
                else round(
                    close * (1 + market_returns[day] + stock_rng.gauss(0, volatility)),
                    2,
                )
            )
            key = {"ts_code": code, "trade_date": day}
            bar = (
                key
                | _make_bar(stock_rng, prev_close, close)
                | {"fetched_at": _make_fetch_time(day)}
            )
            valuation = key | {
                "pe_ttm": round(stock_rng.uniform(4, 60), 1),
                "pb": round(stock_rng.uniform(0.5, 9), 2),
            }
            valuation["fetched_at"] = _make_fetch_time(
                day, stock_rng.choices([3, 16.5, 24, 24.001, -24], [60, 1, 1, 1, 1])[0]
            )
            if stock_rng.random() < 0.08 and day != SATURDAY:
                measure = stock_rng.choice(
                    [
                        "open",
                        "close",
                        "close",
                        "high",
                        "volume",
                        "turnover",
                        "pct_change",
                    ]
                )
                bar[measure] = stock_rng.choice(
                    [None, 0, -1]
                    if measure == "volume"
                    else [*_INVALID_NUMBERS, 0.0, -3.0, close * 10]
                )
            if stock_rng.random() < 0.12 and day != SATURDAY:
                valuation[stock_rng.choice(["pe_ttm", "pb"])] = stock_rng.choice(
                    [*_INVALID_NUMBERS, None, 0.0, 20.0, 100.0, -5.0, 1e300]
                )
            if day == days[30]:
                valuation["pb"] = None
            bars += [bar] if stock_rng.random() > 0.01 or day == SATURDAY else []
            valuations += (
                [valuation] if stock_rng.random() > 0.01 or day == SATURDAY else []
            )
            if code == POLLED:
                polled_prices = (
                    stock_rng.choice([prev_close, prev_close, close, None])
                    for _ in range(stock_rng.randrange(7))
                )
                bars += [
                    bar | {"close": price, "fetched_at": _make_fetch_time(day, -1 - i)}
                    for i, price in enumerate(polled_prices)
                ]
            if stock_rng.random() < 0.03:
                bars.append(
                    bar
                    | {
                        "close": round(close * 1.01, 2),
                        "fetched_at": _make_fetch_time(
                            day, stock_rng.choice([0, 40, 900])
                        ),
                    }
                )
                valuations.append(
                    valuation
                    | {
                        "pe_ttm": stock_rng.choice([None, 15.0, 500.0]),
                        "fetched_at": _make_fetch_time(day, 1200),
                    }
                )
    for bar in [
        bar
        for bar in bars
        if bar["ts_code"] == DIVIDEND_STOCK_CODE and bar["trade_date"] < days[25]
    ]:
        adjusted_prices = {
            name: bar[name] and bar[name] * 0.97
            for name in ("open", "close", "high", "low")
        }
        bars.append(
            bar | adjusted_prices | {"fetched_at": _make_fetch_time(days[25], 4)}
        )
    return bars, valuations


def _simulate_delivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign row IDs, strip leading zeros from some codes, and duplicate some rows."""
    rows_with_ids = [row | {"row_id": i - 50} for i, row in enumerate(rows)]
    for row in rows_with_ids:
        if "ts_code" in row and rng.random() < 0.3:
            row["ts_code"] = row["ts_code"].lstrip("0")
    return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 20)


def _make_index_rows(rng: random.Random, days: list[date]) -> list[dict]:
    rows, level = [], 3000.0
    for day in [*days[3:], date(2025, 6, 2)]:
        level *= 1 + rng.gauss(0, 0.01)
        row = {
            "index_symbol": "sh000300",
            "trade_date": day,
            "close": round(level, 2),
            "fetched_at": _make_fetch_time(day),
        }
        rows.append(row | {"index_symbol": "SH000300", "close": 1.0})
        if rng.random() > 0.06:
            rows.append(row)
        if rng.random() < 0.06:
            rows.append(
                row
                | {
                    "close": rng.choice([*_INVALID_NUMBERS, level + 1]),
                    "fetched_at": _make_fetch_time(day, 30),
                }
            )
    return rows


def _make_index_members(rng: random.Random) -> list[dict]:
    index_specs = {
        "000300": ([date(2024, 11, 2), date(2025, 2, 3), date(2025, 5, 20)], 22),
        "300": ([date(2024, 10, 1), date(2025, 6, 1)], 9),
        "lonely": ([date(2025, 1, 1)], 1),
    }
    rows = []
    for index_code, (snapshots, size) in index_specs.items():
        for snapshot in snapshots:
            codes = rng.sample(REGULAR_CODES + EDGE_CASE_CODES, size)
            for position, code in enumerate([*codes, "999999", codes[0].lstrip("0")]):
                rows.append(
                    {
                        "index_code": index_code,
                        "snapshot_date": snapshot,
                        "list_pos": position // 2 * 3,
                        "code": code,
                    }
                )
    return rows + rows[:5]


def _make_portfolios(rng: random.Random, days: list[date]) -> list[dict]:
    codes = REGULAR_CODES + EDGE_CASE_CODES
    targets = [
        (1, "999999", days[20], 1.0),
        (2, "7", days[0], 0.5),
        (2, "8", date(2025, 6, 2), 0.5),
        (3, POLLED, SATURDAY - timedelta(1), 0.6),
        (3, "9", SATURDAY - timedelta(1), 0.4),
        (3, "10", SATURDAY, 1.0),
        (3, "999999", days[100], 1.0),
        (3, DELISTED, days[120], 0.3),
        (4, FLAT, days[10], 1.0),
        (4, "11", SATURDAY, None),
        *((5, "12", day, 30.0 * (-1) ** i) for i, day in enumerate(days[10:100:15])),
        *((-6, code, days[150], 1 / len(codes)) for code in codes),
    ]
    for portfolio_id in range(10, 18):
        universe = rng.sample(codes[:12], 6)
        for day in rng.sample([*days, SATURDAY], 14):
            for code in rng.choices(universe, k=5):
                weight = rng.choices(
                    [rng.uniform(0.05, 0.4), 0.0, -0.15, rng.choice(_INVALID_NUMBERS)],
                    [12, 1, 1, 1],
                )[0]
                targets.append(
                    (
                        portfolio_id,
                        code.lstrip("0") if rng.random() < 0.3 else code,
                        day,
                        weight,
                    )
                )
    targets += [
        (copy_id, *target[1:])
        for target in targets
        if target[0] == 10
        for copy_id in (20, 2**40)
    ]
    columns = ("row_id", "portfolio_id", "ts_code", "trade_date", "weight")
    return [
        dict(zip(columns, (row_id, *target))) for row_id, target in enumerate(targets)
    ]


def _make_provider_files(rng: random.Random) -> list[dict]:
    days = get_weekdays(date(2025, 5, 28), date(2025, 7, 2))
    files = [
        ("bars", "000007.csv", body)
        for body in (None, "", "\r\n\n", "<html>\nbusy\n</html>", "\n日期,股票代码")
    ]
    files += [
        ("news", "000007.csv", "date\n2025-06-02"),
        ("valuation", "999999", None),
        ("bars", "999999", "日期,股票代码\n"),
    ]
    for code in [
        *REGULAR_CODES[1:],
        *EDGE_CASE_CODES[1:3],
        *EDGE_CASE_CODES[4:],
        "8",
        "9",
    ]:
        close = rng.uniform(10, 60)
        bars = []
        valuations = []
        for day in days:
            prev_close = close
            close = round(close * (1 + rng.gauss(0, 0.02)), 2)
            bar = {"trade_date": day, "ts_code": code} | _make_bar(
                rng, prev_close, close
            )
            bars.append(
                {BAR_HEADERS[name]: value for name, value in bar.items()}
                | {"ts_code": "tag"}
            )
            valuations.append(
                {
                    "trade_date": day,
                    "pe": 1,
                    "pe_ttm": rng.uniform(5, 50),
                    "pb": rng.uniform(1, 5),
                }
            )
        files += [
            ("bars", f"{code}.csv", _make_csv_body(rng, bars)),
            ("valuation", f"{code}.v2.csv", _make_csv_body(rng, valuations)),
        ]
    for name in ("sh000300.csv", "sh000300.csv", "sh000300.csv.old"):
        index_rows = [
            {
                "date": day,
                "open": 1,
                "high": 2,
                "low": 3,
                "close": rng.random(),
                "volume": 7.0,
            }
            for day in days
        ]
        files.append(("index", name, _make_csv_body(rng, index_rows)))
    fetch_times = [
        _make_fetch_time(date(2025, 5, 29)),
        _make_fetch_time(date(2025, 7, 3)),
        _make_fetch_time(date(2025, 7, 3)),
        _make_fetch_time(date(2025, 6, 15)),
    ]
    return [
        {
            "file_id": file_id,
            "feed": feed,
            "file_name": name,
            "fetched_at": rng.choice(fetch_times),
            "body": body,
        }
        for file_id, (feed, name, body) in enumerate(files)
    ]


def _make_csv_body(rng: random.Random, rows: list[dict]) -> str:
    bad_dates = [
        "2025-06-31",
        "2025-6-3",
        "20251301",
        "2025-06-03 24:00:00",
        "2025-06-03T00:00:00",
        " 2025-06-03",
        "",
    ]
    bad_numbers = [
        "",
        "--",
        "nan",
        "Infinity",
        " 1",
        "1d",
        "0x1p3",
        "1e999",
        "+.5e1",
        "12.",
        "1.2e1",
        "12.5",
        "1e19",
        "１２",
    ]
    header = rng.sample(list(rows[0]), len(rows[0]))
    header = [
        name for name in header if name not in ("换手率", "low") or rng.random() < 0.7
    ]

    def format_field(value: object) -> str:
        if isinstance(value, date):
            date_format = rng.choice(["%Y-%m-%d", "%Y%m%d", "%Y-%m-%d 23:59:59"])
            return (
                rng.choice(bad_dates)
                if rng.random() < 0.03
                else value.strftime(date_format)
            )
        return (
            rng.choice(bad_numbers)
            if rng.random() < 0.04 and not isinstance(value, str)
            else str(value)
        )

    lines = [",".join([*header, header[0]])]
    for row in rows:
        lines.append(
            ",".join([*(format_field(row[name]) for name in header), "repeated column"])
        )
        if rng.random() < 0.1:
            lines.append(
                rng.choice(
                    [
                        "",
                        " ",
                        lines[0],
                        lines[-1],
                        lines[-1][:-20],
                        lines[-1] + ",",
                        '"a,b"',
                    ]
                )
            )
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["\n", "\r\n"]).join(
        lines
    )
