-- uses: member_lists
SELECT * FROM member_lists QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY index_code)
