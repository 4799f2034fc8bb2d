-- The distinct padded codes of every member list, each at its lowest position.
SELECT index_code, snapshot_date, lpad(code, greatest(length(code), 6)::INT, '0') AS code, min(list_pos) AS list_pos
FROM index_constituents
GROUP BY 1, 2, 3
