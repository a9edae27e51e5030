-- uses: area_runs
WITH run_months AS (
    SELECT *, unnest(range(date_trunc('month', run_start), run_end, INTERVAL 1 MONTH)) AS opens
    FROM area_runs
    WHERE radius < default_radius
), monthly AS (
    SELECT opens::DATE AS month_start, area,
           sum(epoch_us(least(run_end, opens + INTERVAL 1 MONTH))
               - epoch_us(greatest(run_start, opens))) AS micros
    FROM run_months
    GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY micros DESC, area))::INT AS area_rank,
       area AS delivery_area_id, micros / 3.6e9 AS reduced_hours,
       micros / sum(micros) OVER (PARTITION BY month_start) AS network_share
FROM monthly
QUALIFY area_rank <= 10
