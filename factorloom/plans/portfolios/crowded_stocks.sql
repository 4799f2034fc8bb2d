-- uses: basket_lines
SELECT month_start, ts_code, (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS total_picks, count(*) AS picks
FROM (SELECT date_trunc('month', trade_date)::DATE AS month_start, ts_code FROM basket_lines WHERE weight > 0)
GROUP BY month_start, ts_code
QUALIFY picks * 500 >= total_picks
