-- The readable lines, with all of their fields as numbers and the volume as a whole number.
-- uses: landed_lines
WITH lines AS (
    SELECT *,
        list_transform(fields, lambda f: CASE
            WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(f AS DOUBLE))
            THEN try_cast(f AS DOUBLE) END) AS numbers,
        list_position(header, if(feed = 'bars', '成交量', 'volume')) AS volume_at
    FROM landed_lines
    WHERE line_no > 1 AND len(fields) = len(header) AND trade_date IS NOT NULL
), exact AS (
    SELECT *, if(numbers[volume_at] IS NOT NULL, try_cast(fields[volume_at] AS DECIMAL(38, 18)), NULL) AS lots
    FROM lines
)
SELECT *, if(lots = floor(lots), try_cast(lots AS BIGINT), NULL) AS volume FROM exact
