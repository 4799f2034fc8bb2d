-- uses: latest_member_lists
SELECT code, list_pos, snapshot_date FROM latest_member_lists WHERE index_code = '000300'
