-- The clean rows at which a stock can be valued.
-- uses: clean_panel
SELECT ts_code, trade_date, open, close FROM clean_panel WHERE close > 0
