SELECT source_table, greatest(loaded_at::DATE - happened::DATE, 0)::INT AS days_late,
       count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY source_table ORDER BY days_late)
           / sum(row_count) OVER (PARTITION BY source_table) AS caught_share
FROM (
    SELECT 'radius_log', event_started_timestamp, loaded_at FROM radius_log
    UNION ALL
    SELECT 'purchases', time_received, loaded_at FROM purchases
) AS feeds (source_table, happened, loaded_at)
WHERE happened IS NOT NULL
GROUP BY source_table, days_late
