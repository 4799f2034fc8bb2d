-- uses: basket_lines, composite_scores
SELECT portfolio_id, l.trade_date, count(s.ts_code) FILTER (weight <> 0) AS covered_stocks,
    coalesce(sum(weight) FILTER (s.ts_code IS NOT NULL), 0) AS covered_weight,
    sum(weight * coalesce(standardized_value, 0)) AS value_exposure,
    sum(weight * coalesce(standardized_momentum, 0)) AS momentum_exposure,
    sum(weight * coalesce(standardized_low_vol, 0)) AS low_vol_exposure
FROM basket_lines l ASOF LEFT JOIN composite_scores s ON s.ts_code = l.ts_code AND s.trade_date <= l.trade_date
GROUP BY 1, 2
