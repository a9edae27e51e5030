-- uses: sales
WITH totals AS (
    SELECT area, period_start, sum(cents) AS cents, count(*) AS sold
    FROM sales JOIN hourly_periods ON period_start <= delivered AND delivered < period_end
    WHERE area IS NOT NULL
    GROUP BY ALL
)
SELECT now.area AS delivery_area_id, now.period_start,
       now.cents / 100 AS revenue, now.sold AS purchase_count,
       CASE WHEN h.period_start IS NOT NULL THEN (now.cents - coalesce(was.cents, 0)) / 100 END
           AS revenue_wow_variation,
       CASE WHEN h.period_start IS NOT NULL THEN now.sold - coalesce(was.sold, 0) END
           AS purchase_count_wow_variation
FROM totals AS now
LEFT JOIN hourly_periods AS h ON h.period_start = now.period_start - INTERVAL 1 WEEK
LEFT JOIN totals AS was ON was.area = now.area AND was.period_start = h.period_start
