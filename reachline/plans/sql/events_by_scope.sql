-- uses: complete_log_rows
-- The events of the whole log and of the three parts of it that jobs look at.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM complete_log_rows
    UNION ALL
    SELECT 'known in mid March', * FROM complete_log_rows
    WHERE started < '2024-03-15 12:00:00' AND loaded_at <= '2024-03-15 12:00:00'
    UNION ALL
    SELECT 'happened by April', * FROM complete_log_rows WHERE started <= '2024-04-01'
    UNION ALL
    SELECT 'loaded before March 31', * FROM complete_log_rows WHERE loaded_at < '2024-03-31'
), winners AS (
    SELECT DISTINCT ON (scope, area, started) * FROM scoped ORDER BY loaded_at DESC, radius DESC
)
SELECT *, lead(started) OVER history AS ended, lag(radius) OVER history AS previous_radius,
       row_number() OVER history
           - row_number() OVER (PARTITION BY scope, area, radius ORDER BY started) AS island
FROM winners
WINDOW history AS (PARTITION BY scope, area ORDER BY started)
