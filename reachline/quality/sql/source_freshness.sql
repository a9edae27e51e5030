SELECT *, date_diff('minute', latest_time, TIMESTAMP '2024-04-01') AS lag_minutes,
       (lag_minutes > 1440) IS NOT FALSE AS is_stale
FROM (
    SELECT 'hourly_periods', count(*), max(period_end) FROM hourly_periods
    UNION ALL
    SELECT 'radius_log', count(*), max(event_started_timestamp)
    FROM radius_log WHERE loaded_at <= '2024-04-01'
    UNION ALL
    SELECT 'app_radius_log', count(*), max(event_started_timestamp)
    FROM app_radius_log WHERE loaded_at <= '2024-04-01'
    UNION ALL
    SELECT 'purchases', count(*), max(time_received) FROM purchases WHERE loaded_at <= '2024-04-01'
    UNION ALL
    SELECT 'app_purchases', count(*), max(time_received)
    FROM app_purchases WHERE loaded_at <= '2024-04-01'
) AS sources (source_table, visible_rows, latest_time)
