-- uses: corrected_area_hours
WITH totals AS (
    SELECT ['area_week', 'area', 'week', 'total'][grouping(area, week_start) + 1] AS grain,
           area, week_start, count(*) AS hour_count, sum(cents) AS cents,
           sum(sold)::BIGINT AS sold, sum(micros) AS micros
    FROM (SELECT *, date_trunc('week', period_start)::DATE AS week_start FROM corrected_area_hours)
    GROUP BY CUBE (area, week_start)
    HAVING hour_count > 0
)
SELECT now.grain, now.area AS delivery_area_id, now.week_start, now.hour_count,
       now.cents / 100 AS revenue, now.sold AS purchase_count,
       now.micros / 3.6e9 AS reduction_hours,
       (now.cents - was.cents) / 100 AS revenue_wow_variation,
       now.sold - was.sold AS purchase_count_wow_variation
FROM totals AS now
LEFT JOIN totals AS was
    ON was.area IS NOT DISTINCT FROM now.area AND was.week_start = now.week_start - 7
