-- uses: loadable_csv_lines
SELECT fields[1] AS purchase_id,
       try_cast(fields[2] AS TIMESTAMP) AS time_received,
       try_cast(fields[3] AS TIMESTAMP) AS time_delivered,
       try_cast(fields[4] AS DOUBLE) AS end_amount_with_vat_eur,
       try_cast(fields[5] AS INT) AS dropoff_distance_straight_line_metres,
       fields[6] AS delivery_area_id
FROM loadable_csv_lines
WHERE source_table = 'purchases_csv'
