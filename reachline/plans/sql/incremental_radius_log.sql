-- uses: complete_log_rows
WITH first_batch AS (
    SELECT 1 AS refresh, * FROM complete_log_rows WHERE loaded_at < '2024-02-15'
), two_batches AS (
    FROM first_batch
    UNION ALL
    SELECT 2, * FROM complete_log_rows
    WHERE loaded_at < '2024-03-15'
      AND (started >= (SELECT max(started)::DATE - 1 FROM first_batch)) IS NOT FALSE
), three_batches AS (
    FROM two_batches
    UNION ALL
    SELECT 3, * FROM complete_log_rows
    WHERE (started >= (SELECT max(started)::DATE - 1 FROM two_batches)) IS NOT FALSE
)
SELECT DISTINCT ON (area, started)
       md5(area || '-' || started) AS delivery_radius_event_id, area AS delivery_area_id,
       radius AS delivery_radius_meters, started AS event_started_timestamp
FROM three_batches
ORDER BY refresh DESC, loaded_at DESC, radius DESC
