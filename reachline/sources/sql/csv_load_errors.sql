-- uses: checked_csv_lines
SELECT source_table, line_id, file_name, reason, field_position
FROM checked_csv_lines
WHERE reason IS NOT NULL
