-- uses: events_by_scope
WITH spans AS (
    SELECT scope, area, radius, min(started) AS run_start, max(started) AS last_event_at,
           coalesce(
               CASE WHEN count(ended) = count(*) THEN max(ended) END,
               CASE WHEN scope = 'known in mid March' THEN TIMESTAMP '2024-03-15 12:00:00' END
           ) AS run_end,
           count(*) AS event_count, date_diff('minute', run_start, run_end) AS run_minutes
    FROM events_by_scope
    GROUP BY scope, area, radius, island
)
SELECT spans.*, lasting.radius AS default_radius
FROM spans ASOF LEFT JOIN (FROM spans WHERE run_minutes > 1440) AS lasting
    ON spans.scope = lasting.scope AND spans.area = lasting.area
   AND spans.run_start >= lasting.run_start
