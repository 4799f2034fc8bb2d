-- uses: factor_table
FROM factor_table
