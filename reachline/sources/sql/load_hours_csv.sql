-- uses: loadable_csv_lines
SELECT try_cast(fields[1] AS TIMESTAMP) AS period_start,
       try_cast(fields[2] AS TIMESTAMP) AS period_end
FROM loadable_csv_lines
WHERE source_table = 'hourly_periods_csv'
