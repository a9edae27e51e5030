-- uses: hourly_financial_impact_corrected
SELECT delivery_area_id, count(*) AS hour_count,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM (
    SELECT delivery_area_id, reduction_duration_wow_variation AS x, revenue_wow_variation AS y
    FROM hourly_financial_impact_corrected
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY delivery_area_id
