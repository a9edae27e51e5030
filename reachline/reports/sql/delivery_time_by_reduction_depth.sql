-- uses: sales_with_radius
SELECT CASE WHEN radius >= default_radius THEN 'none' WHEN radius * 2 < default_radius THEN 'deep'
            ELSE 'mild' END AS depth,
       hour(received)::INT AS hour_of_day, count(*) AS purchase_count, avg(took) AS mean_minutes,
       quantile_cont(took, 0.5) AS median_minutes, quantile_cont(took, 0.9) AS p90_minutes
FROM (SELECT *, (epoch_us(delivered) - epoch_us(received)) / 6e7 AS took FROM sales_with_radius)
WHERE took >= 0 AND default_radius IS NOT NULL
GROUP BY ALL
