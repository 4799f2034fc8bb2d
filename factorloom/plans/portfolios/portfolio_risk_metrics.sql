-- uses: curve_steps
SELECT portfolio_id, count(r) AS days,
    if(stddev_samp(r) < 1e-12, 0, sqrt(252) * stddev_samp(r)) AS volatility,
    252 * avg(r) / nullif(volatility, 0) AS sharpe,
    if(stddev_samp(r - b) < 1e-12, 0, sqrt(252) * stddev_samp(r - b)) AS tracking_error,
    252 * avg(r - b) / nullif(tracking_error, 0) AS information_ratio,
    if(stddev_samp(b) >= 1e-12, covar_samp(r, b) / var_samp(b), NULL) AS beta,
    max(1 - nav / peak) AS max_drawdown
FROM curve_steps
GROUP BY portfolio_id
