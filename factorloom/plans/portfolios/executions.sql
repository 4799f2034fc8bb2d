-- The baskets that execute, numbered within their portfolio.
-- uses: portfolio_calendars
SELECT portfolio_id, trade_date AS signal_date, next_date AS execution_date,
    (row_number() OVER (PARTITION BY portfolio_id ORDER BY trade_date))::INT AS period
FROM portfolio_calendars SEMI JOIN basket_lines USING (portfolio_id, trade_date)
WHERE next_date IS NOT NULL
