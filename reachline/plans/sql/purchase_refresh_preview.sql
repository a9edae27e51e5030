-- uses: twice_refreshed_purchases
WITH marked AS (
    SELECT high_water_mark, (high_water_mark::DATE - 1)::TIMESTAMP AS usual,
           CASE WHEN usual > '2024-02-10' THEN TIMESTAMP '2024-02-10' ELSE usual END AS widened,
           usual IS NULL OR (time_received >= usual) IS TRUE AS in_usual,
           usual IS NULL OR (time_received >= widened) IS TRUE AS in_widened,
           loaded_at >= '2024-03-15' AS is_new
    FROM (
        SELECT *, (SELECT max(time_received) FROM twice_refreshed_purchases) AS high_water_mark
        FROM purchases
    )
)
SELECT 'keyed_purchases' AS table_name, max(high_water_mark) AS high_water_mark,
       max(usual) AS lookback_cutoff, count(*) FILTER (in_usual) AS lookback_rows,
       count(*) FILTER (is_new AND NOT in_usual) AS lookback_new_rows_missed,
       max(widened) AS backfill_cutoff, count(*) FILTER (in_widened) AS backfill_rows,
       count(*) FILTER (is_new AND NOT in_widened) AS backfill_new_rows_missed
FROM marked
