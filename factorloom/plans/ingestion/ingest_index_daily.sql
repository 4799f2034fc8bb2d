-- uses: landed_values
SELECT trade_date,
    numbers[list_position(header, 'open')] AS open, numbers[list_position(header, 'high')] AS high,
    numbers[list_position(header, 'low')] AS low, numbers[list_position(header, 'close')] AS close, volume
FROM landed_values
WHERE feed = 'index' AND file_name = 'sh000300.csv' AND trade_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
