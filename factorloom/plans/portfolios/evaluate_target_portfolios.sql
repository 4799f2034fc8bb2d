-- uses: daily_accounts
SELECT *, nav / first(nav) OVER w * 100 AS nav_rebased,
    if(first(benchmark_close) OVER w > 0, benchmark_close / first(benchmark_close) OVER w * 100,
        NULL) AS benchmark_rebased,
    nav_rebased - benchmark_rebased AS excess
FROM (SELECT DISTINCT portfolio_id, trade_date, nav, benchmark_close FROM daily_accounts WHERE rate = 0)
WINDOW w AS (PARTITION BY portfolio_id ORDER BY trade_date)
