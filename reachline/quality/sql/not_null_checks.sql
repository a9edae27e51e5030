-- uses: default_radius_timeline, reduction_events
SELECT model_name, checked_rows, checked_rows - filled AS failures, failures = 0 AS passed
FROM (
    SELECT 'stg_radius_log', count(*), count(delivery_area_id) FROM radius_log
    UNION ALL
    SELECT 'default_radius_timeline', count(*), count(delivery_area_id) FROM default_radius_timeline
    UNION ALL
    SELECT 'reduction_events', count(*), count(delivery_area_id) FROM reduction_events
) AS models (model_name, checked_rows, filled)
