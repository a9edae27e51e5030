WITH layouts (source_table, header, kinds) AS (
    VALUES
        ('radius_log_csv', 'delivery_area_id,delivery_radius_meters,event_started_timestamp',
         ['id', 'bigint', 'time']),
        ('hourly_periods_csv', 'period_start,period_end', ['time', 'time']),
        ('purchases_csv',
         'purchase_id,time_received,time_delivered,end_amount_with_vat_eur,'
             || 'dropoff_distance_straight_line_metres,delivery_area_id',
         ['id', 'time', 'time', 'amount', 'int', 'id'])
), lines AS (
    SELECT 'radius_log_csv' AS source_table, * FROM radius_log_csv
    UNION ALL SELECT 'hourly_periods_csv', * FROM hourly_periods_csv
    UNION ALL SELECT 'purchases_csv', * FROM purchases_csv
), split AS (
    SELECT source_table, line_id, file_name, kinds,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines JOIN layouts USING (source_table)
    WHERE raw_line NOT IN ('', header)
), screened AS (
    SELECT *, list_position(list_transform(fields, lambda f, i: f IS NULL OR CASE kinds[i]
        WHEN 'id' THEN length(f) <= 24
        WHEN 'int' THEN regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
        WHEN 'amount' THEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')
            AND isfinite(try_cast(f AS DOUBLE)) IS TRUE
        ELSE regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND f NOT LIKE '0000%' AND try_cast(f AS TIMESTAMP) IS NOT NULL
        END), false) AS first_invalid
    FROM split
)
SELECT source_table, line_id, file_name, fields,
       CASE WHEN NOT is_well_quoted THEN 'quote'
            WHEN len(fields) <> len(kinds) THEN 'field_count'
            WHEN first_invalid IS NOT NULL THEN 'value' END AS reason,
       CASE WHEN reason = 'value' THEN first_invalid::INT END AS field_position
FROM screened
