-- uses: member_lists
WITH steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY index_code ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT index_code, snapshot_date FROM member_lists)
)
SELECT s.index_code, s.snapshot_date, m.code, s.previous_date,
    if(max(m.snapshot_date) = s.snapshot_date, 'added', 'removed') AS action
FROM steps s
JOIN member_lists m ON m.index_code = s.index_code AND m.snapshot_date IN (s.snapshot_date, s.previous_date)
WHERE s.previous_date IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) = 1
