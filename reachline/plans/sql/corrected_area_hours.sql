-- uses: reduction_events_corrected, sales
WITH sold AS (
    SELECT area, date_trunc('hour', received) AS period_start, sum(cents) AS cents, count(*) AS n
    FROM sales
    GROUP BY ALL
), reduced AS (
    SELECT delivery_area_id AS area, period_start, count(*) AS n,
           sum(epoch_us(least(event_ended_timestamp, period_end))
               - epoch_us(greatest(event_started_timestamp, period_start))) AS micros
    FROM reduction_events_corrected
    JOIN hourly_periods
        ON event_started_timestamp < period_end AND period_start < event_ended_timestamp
    WHERE is_radius_reduction = 1
    GROUP BY ALL
), covered AS (
    SELECT delivery_area_id AS area, period_start, default_delivery_radius
    FROM hourly_periods
    JOIN reduction_events_corrected
        ON event_started_timestamp < period_start + INTERVAL 30 MINUTE
       AND period_start + INTERVAL 30 MINUTE <= event_ended_timestamp
)
SELECT covered.*, coalesce(sold.cents, 0)::BIGINT AS cents, coalesce(sold.n, 0) AS sold,
       coalesce(reduced.micros, 0)::BIGINT AS micros, coalesce(reduced.n, 0) AS reductions
FROM covered LEFT JOIN sold USING (area, period_start) LEFT JOIN reduced USING (area, period_start)
