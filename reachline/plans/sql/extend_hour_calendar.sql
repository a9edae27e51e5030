WITH facts AS (
    SELECT event_started_timestamp AS happened, true AS is_log FROM radius_log
    UNION ALL
    SELECT time_received, false FROM purchases
), all_hours AS (
    SELECT period_start FROM hourly_periods
    UNION
    SELECT unnest(generate_series(
        date_trunc('hour', min(happened)), max(happened) + INTERVAL 1 MONTH, INTERVAL 1 HOUR
    ))
    FROM facts
)
SELECT period_start, period_start + INTERVAL 1 HOUR AS period_end,
       period_start NOT IN (SELECT period_start FROM hourly_periods) AS is_new,
       count(*) FILTER (is_log) AS log_rows, count(*) FILTER (NOT is_log) AS purchase_rows
FROM all_hours LEFT JOIN facts ON date_trunc('hour', happened) = period_start
GROUP BY period_start
