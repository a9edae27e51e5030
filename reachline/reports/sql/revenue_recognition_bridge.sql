-- uses: sales
WITH booked AS (
    SELECT area, cents, date_trunc('month', received)::DATE AS taken,
           CASE WHEN delivered IS NOT NULL
                THEN date_trunc('month', greatest(received, delivered))::DATE END AS earned
    FROM sales
    WHERE area IS NOT NULL AND received IS NOT NULL
), area_months AS (
    SELECT DISTINCT area, unnest([taken, earned]) AS month_start FROM booked
)
SELECT area AS delivery_area_id, month_start,
       sum(if(taken < month_start AND (earned < month_start) IS NOT TRUE, cents, 0)) / 100
           AS opening_balance,
       sum(if(taken = month_start, cents, 0)) / 100 AS intake_revenue,
       sum(if(earned = month_start, cents, 0)) / 100 AS recognized_revenue,
       sum(if(taken <= month_start AND (earned <= month_start) IS NOT TRUE, cents, 0)) / 100
           AS closing_balance
FROM area_months JOIN booked USING (area)
WHERE month_start IS NOT NULL
GROUP BY ALL
