-- uses: industry_returns
SELECT * EXCLUDE (market_value),
    100 * product(1 + index_return) OVER (PARTITION BY industry ORDER BY trade_date) AS index_level
FROM industry_returns
