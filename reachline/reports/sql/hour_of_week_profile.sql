-- uses: corrected_area_hours
SELECT area AS delivery_area_id, isodow(period_start)::INT AS iso_weekday,
       hour(period_start)::INT AS hour_of_day, count(*) AS hour_count,
       count(*) FILTER (micros > 0) AS reduced_hour_count, avg(micros) / 3.6e9 AS reduced_share,
       avg(cents) FILTER (micros > 0) / 100 AS mean_revenue_reduced,
       avg(cents) FILTER (micros = 0) / 100 AS mean_revenue_normal
FROM corrected_area_hours
GROUP BY ALL
