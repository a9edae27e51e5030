-- uses: area_runs
WITH run_days AS (
    SELECT *, least(run_end, TIMESTAMP '2024-04-01') AS counted_until,
           unnest(range(date_trunc('day', run_start), counted_until, INTERVAL 1 DAY)) AS midnight
    FROM area_runs
), pieces AS (
    SELECT *, epoch_us(least(counted_until, midnight + INTERVAL 1 DAY))
                  - epoch_us(greatest(run_start, midnight)) AS micros
    FROM run_days
)
SELECT area AS delivery_area_id, midnight::DATE AS period_date,
       sum(micros) / 3.6e9 AS covered_hours,
       sum(radius::HUGEINT * micros) / sum(micros) AS mean_radius, min(radius) AS min_radius,
       coalesce(sum(micros) FILTER (radius < default_radius), 0) / 3.6e9 AS reduced_hours,
       coalesce(sum(micros) FILTER (radius > default_radius), 0) / 3.6e9 AS widened_hours
FROM pieces
WHERE micros > 0
GROUP BY ALL
