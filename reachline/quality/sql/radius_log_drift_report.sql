-- uses: area_events, incremental_radius_log
SELECT area AS delivery_area_id, started AS event_started_timestamp,
       CASE WHEN was.delivery_radius_meters IS NULL THEN 'missing' ELSE 'outdated' END AS drift,
       started::DATE AS backfill_date, radius AS delivery_radius_meters,
       was.delivery_radius_meters AS stored_radius
FROM area_events
LEFT JOIN incremental_radius_log AS was
    ON was.delivery_area_id = area AND was.event_started_timestamp = started
WHERE radius IS DISTINCT FROM was.delivery_radius_meters
