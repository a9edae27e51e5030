-- uses: loadable_csv_lines
SELECT fields[1] AS delivery_area_id,
       try_cast(fields[2] AS BIGINT) AS delivery_radius_meters,
       try_cast(fields[3] AS TIMESTAMP) AS event_started_timestamp
FROM loadable_csv_lines
WHERE source_table = 'radius_log_csv'
