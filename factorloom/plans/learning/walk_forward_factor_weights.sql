-- uses: learning_examples
WITH equations AS (
    SELECT month_start, count(*) AS examples,
        array_value(avg(v * v) + 0.01, avg(v * m), avg(v * l)) AS a,
        array_value(avg(m * v), avg(m * m) + 0.01, avg(m * l)) AS b,
        array_value(avg(l * v), avg(l * m), avg(l * l) + 0.01) AS c,
        array_value(avg(target * v), avg(target * m), avg(target * l)) AS y
    FROM (SELECT DISTINCT date_trunc('month', trade_date)::DATE AS month_start FROM learning_examples)
    JOIN learning_examples ON forward_5_date < month_start
    WHERE target IS NOT NULL
    GROUP BY month_start
)
SELECT month_start, examples, x1 AS value_weight, x2 AS momentum_weight, x3 AS low_vol_weight FROM (${cramer_solutions})
