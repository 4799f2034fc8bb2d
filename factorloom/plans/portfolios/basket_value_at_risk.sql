-- uses: basket_lines, simple_returns
WITH moves AS (
    SELECT l.*, r.trade_date AS day, simple_return
    FROM basket_lines l
    JOIN simple_returns r ON r.ts_code = l.ts_code AND r.trade_date BETWEEN l.trade_date - 89 AND l.trade_date
    WHERE weight <> 0 AND simple_return IS NOT NULL
), losses AS (
    SELECT portfolio_id, trade_date, -sum(weight * simple_return) AS loss
    FROM moves
    GROUP BY portfolio_id, trade_date, day
), worst AS (
    SELECT *, count(*) OVER w AS days
    FROM losses
    WINDOW w AS (PARTITION BY portfolio_id, trade_date)
    QUALIFY row_number() OVER (w ORDER BY loss DESC) <= (days + 19) // 20
), covered AS (
    SELECT portfolio_id, trade_date, sum(weight) AS weight
    FROM (SELECT DISTINCT portfolio_id, trade_date, ts_code, weight FROM moves)
    GROUP BY ALL
)
SELECT portfolio_id, trade_date, coalesce(max(days), 0) AS scenarios, coalesce(max(weight), 0) AS covered_weight,
    min(loss) FILTER (days >= 20) AS value_at_risk, avg(loss) FILTER (days >= 20) AS expected_shortfall
FROM (SELECT DISTINCT portfolio_id, trade_date FROM basket_lines)
LEFT JOIN covered USING (portfolio_id, trade_date)
LEFT JOIN worst USING (portfolio_id, trade_date)
GROUP BY ALL
