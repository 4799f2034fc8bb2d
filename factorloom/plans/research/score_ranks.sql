-- Every stock's place on every date, best score first and ties to the lower code.
-- uses: composite_scores
SELECT trade_date, (row_number() OVER (PARTITION BY trade_date ORDER BY composite_score DESC, ts_code))::INT AS place,
    ts_code, composite_score
FROM composite_scores
