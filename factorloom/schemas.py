"""Schemas of the tables that the library reads and writes."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

# The data provider's header for each column of a daily bar, in the provider's order.
BAR_HEADERS = {
    "trade_date": "日期",
    "ts_code": "股票代码",
    "open": "开盘",
    "close": "收盘",
    "high": "最高",
    "low": "最低",
    "volume": "成交量",
    "amount": "成交额",
    "amplitude": "振幅",
    "pct_change": "涨跌幅",
    "change": "涨跌额",
    "turnover": "换手率",
}

PANEL_KEY = ("ts_code", "trade_date")
BAR_MEASURES = tuple(name for name in BAR_HEADERS if name not in PANEL_KEY)
INDEX_MEASURES = ("open", "high", "low", "close", "volume")
RATIOS = ("pe_ttm", "pb")

# Deduplication order for fetches and for landed file rows: the row that sorts last is kept for each key.
FETCH_ORDER = ("fetched_at", "row_id")
LINE_ORDER = ("fetched_at", "file_id", "line_no")
# Deduplication order for tables with both sources. Landed file rows take precedence on equal timestamps.
SOURCE_ORDER = ("fetched_at", "file_id", "line_no", "row_id")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _numeric_types(*names: str) -> dict[str, DataType]:
    return {name: _LONG if name == "volume" else _DOUBLE for name in names}


# Tables in a market data folder. The first three store the full fetch history.
MARKET_TABLES = {
    "stock_daily": _build_schema(
        row_id=_LONG,
        ts_code=_TEXT,
        trade_date=_DATE,
        **_numeric_types(*BAR_MEASURES),
        fetched_at=_TIME
    ),
    "valuation": _build_schema(
        row_id=_LONG,
        ts_code=_TEXT,
        trade_date=_DATE,
        **_numeric_types(*RATIOS),
        fetched_at=_TIME
    ),
    "index_daily": _build_schema(
        row_id=_LONG,
        index_symbol=_TEXT,
        trade_date=_DATE,
        **_numeric_types(*INDEX_MEASURES),
        fetched_at=_TIME
    ),
    "index_constituents": _build_schema(
        index_code=_TEXT,
        snapshot_date=_DATE,
        list_pos=_INT,
        code=_TEXT,
        stock_name=_TEXT,
    ),
    "stock_profile": _build_schema(ts_code=_TEXT, stock_name=_TEXT, industry=_TEXT),
    "portfolio_targets": _build_schema(
        row_id=_LONG,
        portfolio_id=_LONG,
        ts_code=_TEXT,
        trade_date=_DATE,
        weight=_DOUBLE,
    ),
    "provider_files": _build_schema(
        file_id=_LONG, feed=_TEXT, file_name=_TEXT, fetched_at=_TIME, body=_TEXT
    ),
}


@dataclass(frozen=True)
class Layout:
    """A table schema with optional per-column CSV header overrides.

    ``extras`` lists the headers of columns outside the schema. Their values are stored in the ``extras`` array column.
    """

    schema: StructType
    headers: dict[str, str] = field(default_factory=dict)
    extras: tuple[str, ...] | None = None

    def header(self, column: str) -> str:
        """Return the CSV header for a column."""
        return self.headers.get(column, column)

    def with_extras(self, names: Sequence[str]) -> "Layout":
        """Return a copy with extra string columns, appending underscores on case-insensitive header collisions."""
        used_headers = {self.header(column).lower() for column in self.schema.names}
        extras = []
        for name in names:
            while name.lower() in used_headers:
                name += "_"
            used_headers.add(name.lower())
            extras.append(name)
        return Layout(self.schema, self.headers, tuple(extras))


# Tables passed between the stages of the research pipeline.
STAGE_TABLES = {
    "index_constituents": Layout(
        _build_schema(code=_TEXT, list_pos=_INT, snapshot_date=_DATE)
    ),
    "stock_daily": Layout(
        _build_schema(trade_date=_DATE, ts_code=_TEXT, **_numeric_types(*BAR_MEASURES)),
        BAR_HEADERS,
    ),
    "valuation": Layout(
        _build_schema(ts_code=_TEXT, trade_date=_DATE, **_numeric_types(*RATIOS))
    ),
    "benchmark": Layout(
        _build_schema(trade_date=_DATE, **_numeric_types(*INDEX_MEASURES)),
        {"trade_date": "date"},
    ),
    "ingest_report": Layout(
        _build_schema(
            ts_code=_TEXT,
            feed=_TEXT,
            files=_LONG,
            failed_files=_LONG,
            loaded_rows=_LONG,
            first_date=_DATE,
            last_date=_DATE,
            status=_TEXT,
        )
    ),
    "clean_data": Layout(
        _build_schema(
            ts_code=_TEXT,
            trade_date=_DATE,
            **_numeric_types(*BAR_MEASURES, *RATIOS, "market_cap")
        )
    ),
    "factor_data": Layout(
        _build_schema(
            trade_date=_DATE,
            ts_code=_TEXT,
            **_numeric_types("value", "momentum", "low_vol")
        )
    ),
    "rebalance_dates": Layout(
        _build_schema(
            trade_date=_DATE,
            period=_INT,
            candidates=_LONG,
            first_date=_DATE,
            last_date=_DATE,
        )
    ),
    "portfolio_holding": Layout(
        _build_schema(ts_code=_TEXT, trade_date=_DATE, weight=_DOUBLE)
    ),
    "value_curve": Layout(
        _build_schema(
            trade_date=_DATE,
            **_numeric_types(
                "nav", "benchmark_close", "nav_rebased", "benchmark_rebased", "excess"
            )
        )
    ),
}
