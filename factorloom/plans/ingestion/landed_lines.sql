-- Every line of every landed file, with the file's header and the day written in the line, if it is a real one.
WITH files AS (
    SELECT file_id, feed, file_name, fetched_at,
        string_split(replace(replace(coalesce(body, ''), chr(65279), ''), chr(13), ''), chr(10)) AS lines
    FROM provider_files
    WHERE feed IN ('bars', 'valuation', 'index')
), lines AS (
    SELECT * EXCLUDE (lines), string_split(lines[1], ',') AS header,
        generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS raw_line
    FROM files
), split AS (
    SELECT *, string_split(raw_line, ',') AS fields,
        list_position(header, CASE feed WHEN 'bars' THEN '日期' WHEN 'index' THEN 'date'
            ELSE 'trade_date' END) AS date_at,
        list_position(header, '股票代码') AS code_at,
        fields[date_at] AS written, fields[code_at] AS code, split_part(file_name, '.', 1) AS stem
    FROM lines
), dated AS (
    SELECT *, try_strptime(written, ['%Y-%m-%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S']) AS moment FROM split
)
SELECT * EXCLUDE (written, moment, stem), lpad(stem, greatest(length(stem), 6)::INT, '0') AS file_code,
    CASE WHEN year(moment) BETWEEN 1 AND 9999
        AND written IN (strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y%m%d'), strftime(moment, '%Y-%m-%d %H:%M:%S'))
        THEN moment::DATE END AS trade_date
FROM dated
