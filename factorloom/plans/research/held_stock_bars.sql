-- uses: build_portfolio
SELECT ts_code, trade_date, open, high, low, close, volume
FROM clean_panel
WHERE ts_code IN (SELECT ts_code FROM build_portfolio)
