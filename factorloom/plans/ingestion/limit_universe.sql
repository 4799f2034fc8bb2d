-- uses: latest_member_lists
SELECT index_code, code, snapshot_date, list_pos,
    (row_number() OVER (PARTITION BY index_code ORDER BY list_pos, code))::INT AS place
FROM latest_member_lists
QUALIFY place <= 20
