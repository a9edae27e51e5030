-- uses: area_events
WITH RECURSIVE cuts AS (
    SELECT area, started FROM area_events WHERE radius < previous_radius
), links AS (
    SELECT DISTINCT one.area, other.area AS neighbour
    FROM cuts AS one JOIN cuts AS other USING (started)
), reach (origin, area) AS (
    SELECT area, area FROM area_events
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (area)
)
SELECT origin AS delivery_area_id, min(area) AS group_id, count(*) AS group_size
FROM reach
GROUP BY origin
