-- uses: ranked_purchase_versions
WITH first_batch AS (
    SELECT DISTINCT ON (purchase_id) * FROM ranked_purchase_versions
    WHERE loaded_at < '2024-02-15' ORDER BY version_rank
), picked AS (
    SELECT DISTINCT ON (purchase_id) * FROM ranked_purchase_versions
    WHERE loaded_at < '2024-03-15' ORDER BY version_rank
), second_batch AS (
    FROM picked
    WHERE time_received >= (SELECT max(time_received)::DATE - 1 FROM first_batch)
       OR (SELECT count(time_received) FROM first_batch) = 0
)
FROM second_batch
UNION ALL
FROM first_batch ANTI JOIN second_batch USING (purchase_id)
