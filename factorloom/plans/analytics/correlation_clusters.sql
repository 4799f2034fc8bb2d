-- uses: correlated_pairs
WITH RECURSIVE edges AS (
    SELECT code_a AS one, code_b AS other FROM correlated_pairs UNION ALL SELECT code_b, code_a FROM correlated_pairs
), reach AS (
    SELECT DISTINCT ts_code, ts_code AS reached FROM clean_panel
    UNION
    SELECT ts_code, other FROM reach JOIN edges ON one = reached
)
SELECT ts_code, min(reached) AS cluster_code, count(*) AS cluster_size,
    (SELECT count(*) FROM edges WHERE one = ts_code) AS links
FROM reach
GROUP BY ts_code
