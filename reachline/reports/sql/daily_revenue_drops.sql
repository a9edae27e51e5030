-- uses: corrected_area_hours
WITH daily AS (
    SELECT area, period_start::DATE AS period_date, sum(cents)::DOUBLE AS cents,
           sum(micros) AS micros
    FROM corrected_area_hours
    GROUP BY ALL
)
SELECT now.area AS delivery_area_id, now.period_date, now.cents / 100 AS revenue,
       median(was.cents) / 100 AS baseline_revenue,
       (median(was.cents) - now.cents) / 100 AS shortfall, now.micros / 3.6e9 AS reduction_hours
FROM daily AS now
JOIN daily AS was ON was.area = now.area AND now.period_date - was.period_date IN (7, 14, 21, 28)
GROUP BY now.area, now.period_date, now.cents, now.micros
HAVING count(*) = 4 AND median(was.cents) > 0 AND now.cents * 2 < median(was.cents)
