SELECT row_number() OVER (
           ORDER BY delivery_area_id NULLS LAST, event_started_timestamp NULLS LAST,
                    delivery_radius_meters NULLS LAST
       ) AS row_position,
       delivery_area_id, delivery_radius_meters, event_started_timestamp
FROM radius_log
