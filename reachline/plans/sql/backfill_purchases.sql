-- uses: twice_refreshed_purchases
WITH batch AS (
    FROM ranked_purchase_versions
    WHERE version_rank = 1 AND (
        time_received >= '2024-02-10'
        OR time_received >= (SELECT max(time_received)::DATE - 1 FROM twice_refreshed_purchases)
        OR (SELECT count(time_received) FROM twice_refreshed_purchases) = 0
    )
)
SELECT * EXCLUDE (loaded_at, version_rank)
FROM (FROM batch UNION ALL FROM twice_refreshed_purchases ANTI JOIN batch USING (purchase_id))
