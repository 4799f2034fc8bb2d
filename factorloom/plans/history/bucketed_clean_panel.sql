-- uses: clean_panel
FROM clean_panel
