SELECT *, CASE WHEN delivery_area_id IS NULL THEN 'null_area'
               WHEN event_started_timestamp IS NULL THEN 'null_time'
               WHEN delivery_radius_meters IS NULL THEN 'null_radius'
               WHEN row_number() OVER rivals = 1 THEN NULL
               WHEN delivery_radius_meters = first_value(delivery_radius_meters) OVER rivals
                   THEN 'duplicate'
               WHEN loaded_at = first_value(loaded_at) OVER rivals THEN 'conflict'
               ELSE 'superseded' END AS reason
FROM radius_log
WINDOW rivals AS (
    PARTITION BY delivery_area_id, event_started_timestamp, delivery_radius_meters IS NULL
    ORDER BY loaded_at DESC, delivery_radius_meters DESC
)
QUALIFY reason IS NOT NULL
