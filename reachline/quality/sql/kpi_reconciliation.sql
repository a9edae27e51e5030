-- uses: hourly_financial_impact, hourly_financial_impact_corrected
WITH source (period_date, n, cents) AS (
    SELECT received::DATE, count(*), sum(cents) FROM sales GROUP BY ALL
), original (period_date, n, cents) AS (
    SELECT period_start::DATE, sum(purchase_count)::BIGINT, sum(round(revenue * 100))
    FROM hourly_financial_impact GROUP BY ALL
), corrected (period_date, n, cents) AS (
    SELECT period_start::DATE, sum(purchase_count)::BIGINT, sum(round(revenue * 100))
    FROM hourly_financial_impact_corrected GROUP BY ALL
)
SELECT period_date,
       coalesce(source.n, 0) AS source_count, coalesce(source.cents, 0) / 100 AS source_revenue,
       original.n AS mart_count, original.cents / 100 AS mart_revenue,
       corrected.n AS corrected_count, corrected.cents / 100 AS corrected_revenue,
       (coalesce(source.cents, 0) - corrected.cents) / 100 AS uncovered_revenue
FROM original JOIN corrected USING (period_date) LEFT JOIN source USING (period_date)
