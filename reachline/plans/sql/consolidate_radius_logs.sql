WITH both_logs (source_system, raw_area, started, radius, loaded_at) AS (
    SELECT 'oms', delivery_area_id, event_started_timestamp, delivery_radius_meters, loaded_at
    FROM radius_log
    UNION ALL
    SELECT 'app', delivery_area_id, event_started_timestamp, (delivery_radius_km * 1000)::BIGINT,
           loaded_at
    FROM app_radius_log
), winners AS (
    SELECT DISTINCT ON (source_system, area, started) *,
           translate(trim(raw_area, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS area
    FROM both_logs
    WHERE area <> '' AND started IS NOT NULL AND radius IS NOT NULL
    ORDER BY loaded_at DESC, radius DESC
)
SELECT md5(area || '-' || started) AS delivery_radius_event_id, area AS delivery_area_id,
       arg_max(radius, source_system) AS delivery_radius_meters,
       started AS event_started_timestamp, max(source_system) AS source_system,
       count(DISTINCT radius) > 1 AS has_conflict
FROM winners
GROUP BY area, started
