-- uses: area_events
SELECT md5(area || '-' || started) AS delivery_radius_event_id, area AS delivery_area_id,
       radius AS delivery_radius_meters, started AS event_started_timestamp, loaded_at
FROM area_events
