-- uses: checked_csv_lines
SELECT source_table, fields
FROM checked_csv_lines
QUALIFY count(reason) OVER (PARTITION BY source_table, file_name) = 0
