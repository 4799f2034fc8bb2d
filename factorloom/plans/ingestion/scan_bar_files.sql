-- uses: landed_values
SELECT file_id, line_no, lpad(code, greatest(length(code), 6)::INT, '0') AS ts_code, trade_date,
    numbers[list_position(header, '开盘')] AS open,
    numbers[list_position(header, '收盘')] AS close,
    numbers[list_position(header, '最高')] AS high,
    numbers[list_position(header, '最低')] AS low,
    volume,
    numbers[list_position(header, '成交额')] AS amount,
    numbers[list_position(header, '振幅')] AS amplitude,
    numbers[list_position(header, '涨跌幅')] AS pct_change,
    numbers[list_position(header, '涨跌额')] AS change,
    numbers[list_position(header, '换手率')] AS turnover
FROM landed_values
WHERE feed = 'bars' AND code <> ''
