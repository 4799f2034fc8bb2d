-- Per date of a table named pairs, the least squares fit of r on v, m, l and a constant.
WITH equations AS (
    SELECT trade_date, count(*) AS stocks, avg(r) AS mean_r, array_value(avg(v), avg(m), avg(l)) AS means,
        if(min(r) < max(r), var_pop(r), NULL) AS variance,
        array_value(var_pop(v), covar_pop(v, m), covar_pop(v, l)) AS a,
        array_value(covar_pop(m, v), var_pop(m), covar_pop(m, l)) AS b,
        array_value(covar_pop(l, v), covar_pop(l, m), var_pop(l)) AS c,
        array_value(covar_pop(r, v), covar_pop(r, m), covar_pop(r, l)) AS y,
        min(v) < max(v) AND min(m) < max(m) AND min(l) < max(l) AS all_vary
    FROM pairs
    GROUP BY trade_date
    HAVING stocks >= 5
), solved AS (
    SELECT *, if(all_vary AND determinant > 1e-12 * a[1] * b[2] * c[3], [x1, x2, x3], NULL) AS x
    FROM (${cramer_solutions})
)
SELECT trade_date, stocks, mean_r - list_dot_product(x, means) AS intercept,
    x[1] AS value_premium, x[2] AS momentum_premium, x[3] AS low_vol_premium,
    list_dot_product(x, y) / variance AS r_squared
FROM solved
