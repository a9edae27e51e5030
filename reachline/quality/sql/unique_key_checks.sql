-- uses: hourly_financial_impact
WITH key_counts (model_name, has_null, copies, kinds) AS (
    SELECT 'radius_log', delivery_area_id IS NULL OR event_started_timestamp IS NULL, count(*),
           count(DISTINCT [delivery_radius_meters])
    FROM radius_log GROUP BY delivery_area_id, event_started_timestamp
    UNION ALL
    SELECT 'purchases', purchase_id IS NULL, count(*), count(DISTINCT p)
    FROM (SELECT * EXCLUDE (loaded_at) FROM purchases) AS p GROUP BY purchase_id
    UNION ALL
    SELECT 'hourly_financial_impact', delivery_area_per_hour_id IS NULL, count(*), count(DISTINCT m)
    FROM hourly_financial_impact AS m GROUP BY delivery_area_per_hour_id
    UNION ALL
    SELECT unnest(['radius_log', 'purchases', 'hourly_financial_impact']), true, 0, 0
)
SELECT model_name, sum(copies)::BIGINT AS checked_rows,
       (sum(copies) FILTER (has_null))::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null AND copies > 1) AS repeated_keys,
       checked_rows - null_key_rows - count(*) FILTER (NOT has_null) AS surplus_rows,
       count(*) FILTER (NOT has_null AND kinds > 1) AS conflicting_keys,
       null_key_rows + repeated_keys = 0 AS passed
FROM key_counts
GROUP BY model_name
