"""Default research parameters. Operators and jobs take them as keyword arguments."""

from datetime import date

# Ingestion scope: the constituents of one index, a benchmark and an inclusive date range.
INDEX_CODE = "000300"
BENCHMARK = "sh000300"
START_DATE = date(2025, 6, 1)
END_DATE = date(2025, 6, 30)
QUICK_RUN_MEMBERS = 20
CODE_WIDTH = 6

# Valid ranges for valuation ratios; both bounds are exclusive.
RATIO_BOUNDS = {"pe_ttm": (0.0, 100.0), "pb": (0.0, 20.0)}

# Factor names and the lookback window, in rows per stock.
FACTORS = ("value", "momentum", "low_vol")
LOOKBACK = 10

# Strategy: stocks per basket and calendar days between rebalances.
TOP_N = 5
STEP_DAYS = 3

# Evaluation: initial capital, base value of the equity curves, and commission rate on traded value.
CAPITAL = 10_000_000.0
CURVE_BASE = 100.0
COMMISSION = 0.0005

# Risk and ML models treat returns beyond RETURN_LIMIT as data errors and clip z-scores at SCORE_LIMIT.
RETURN_LIMIT = 0.25
SCORE_LIMIT = 3.0
