-- Value and cash at every execution, kept one execution after the other, without and with commission.
-- uses: execution_quotes
WITH RECURSIVE steps AS (
    SELECT portfolio_id, period,
        list({'weight': coalesce(weight, 0), 'carried': coalesce(old_weight / old_price * price, 0)}) AS stocks
    FROM executions LEFT JOIN execution_quotes USING (portfolio_id, period)
    GROUP BY ALL
), ledger AS (
    SELECT portfolio_id, unnest([0, 0.0005])::DOUBLE AS rate, 0 AS period, 1e7 AS value, 1e7 AS cash, 0e0 AS fees
    FROM (SELECT DISTINCT portfolio_id FROM portfolio_calendars)
    UNION ALL
    SELECT portfolio_id, rate, period, worth, worth - worth * invested - fee, fees + fee
    FROM (
        SELECT *, list_sum([s.weight FOR s IN stocks]) AS invested,
            rate * list_sum([abs(worth * s.weight - value * s.carried) FOR s IN stocks]) AS fee
        FROM (
            SELECT steps.*, rate, value, fees, cash + value * list_sum([s.carried FOR s IN stocks]) AS worth
            FROM ledger JOIN steps ON steps.portfolio_id = ledger.portfolio_id AND steps.period = ledger.period + 1
        )
    )
)
FROM ledger
