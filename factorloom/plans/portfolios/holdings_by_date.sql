-- uses: basket_lines
SELECT portfolio_id, trade_date, map(list(ts_code ORDER BY ts_code), list(weight ORDER BY ts_code)) AS weights,
    count(*) AS stocks, sum(weight) AS invested
FROM basket_lines
GROUP BY portfolio_id, trade_date
