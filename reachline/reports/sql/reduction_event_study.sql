-- uses: area_episodes, sales
WITH windows AS (
    SELECT anchor, unnest(range(-180, 180, 15))::INT AS offset_minutes
    FROM (VALUES ('start'), ('end')) AS anchors (anchor)
), bounds AS (
    SELECT area, unnest(['start', 'end']) AS anchor, unnest([episode_start, episode_end]) AS bound
    FROM area_episodes
    WHERE episode_end IS NOT NULL
), distances AS (
    SELECT anchor, 15 * floor((epoch_us(received) - epoch_us(bound)) / 9e8) AS apart, count(*) AS n
    FROM bounds JOIN sales USING (area)
    GROUP BY ALL
)
SELECT windows.*, coalesce(now.n, 0) AS purchase_count, coalesce(was.n, 0) AS prior_purchase_count
FROM windows
LEFT JOIN distances AS now ON now.anchor = windows.anchor AND now.apart = offset_minutes
LEFT JOIN distances AS was ON was.anchor = windows.anchor AND was.apart = offset_minutes - 7 * 1440
