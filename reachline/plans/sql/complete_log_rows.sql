SELECT delivery_area_id AS area, event_started_timestamp AS started,
       delivery_radius_meters AS radius, loaded_at
FROM radius_log
WHERE area IS NOT NULL AND started IS NOT NULL AND radius IS NOT NULL
