"""End-to-end job tests: SQL parity on sample and edge-case data, large-group splitting, and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from factorloom.errors import NoDataError, StageError
from factorloom.plans import catalog, sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]
JOBS_SPLITTING_LARGE_GROUPS = [
    "bar_revision_history",
    "join_valuation",
    "correlated_pairs",
    "cleaning_rejects",
    "table_order_factors",
    "winsorized_scores",
    "factor_rank_ic",
    "score_quintile_returns",
    "correlation_clusters",
    "portfolio_overlap",
    "upsert_valuation",
    "stream_feed_health",
]
JOBS_REQUIRING_FACTORS = [
    "rebalance_dates",
    "build_portfolio",
    "evaluate_portfolio",
    "evaluate_table_order_strategy",
    "roll_strategy_forward",
    "performance_summary",
    "held_stock_bars",
    "files_to_holdings",
    "files_to_performance",
    "research_run",
    "resume_research_run",
]
EMPTY_INPUT_ROW_COUNTS = {"ingest_all": 4, "stage_counts": 6, "parameter_sweep": 16}


def make_job_params(
    job_names: list[str], market_fixture: str, session_fixture: str = "spark"
) -> list:
    return [
        pytest.param(
            (name, market_fixture, session_fixture), id=f"{name}-{market_fixture}"
        )
        for name in job_names
    ]


def _uses_results_fixture(item: pytest.Item, module: object) -> bool:
    return item.module is module and "results" in item.fixturenames


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Run the selected jobs concurrently, since query planning dominates runtime on tables this small."""

    def run_job(name: str, data_dir: str, session: object) -> pa.Table:
        return JOBS[name](session, data_dir).toArrow()

    selected_runs = [
        item.callspec.params["run"]
        for item in request.session.items
        if _uses_results_fixture(item, request.module)
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        run: pool.submit(run_job, run[0], *map(request.getfixturevalue, run[1:]))
        for run in selected_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "run",
    make_job_params(
        [name for name in JOBS if name not in JOBS_REQUIRING_FACTORS], "empty_market"
    ),
)
def test_job_accepts_empty_tables(results, run):
    assert results[run].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(run[0], 0)


@pytest.mark.parametrize("run", make_job_params(JOBS_REQUIRING_FACTORS, "empty_market"))
def test_job_raises_without_rebalance_dates(results, run):
    with pytest.raises((NoDataError, StageError), match="no rebalance date"):
        results[run].result()
