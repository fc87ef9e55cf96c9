-- Offers decided and accepted per offer month.
WITH offers AS (
  SELECT CAST(date_trunc('month', offer_date) AS DATE) AS month_start_date, count(*) AS decided, count(*) FILTER (WHERE offer_status = 'Accepted') AS accepted
  FROM fact_offer WHERE offer_date IS NOT NULL AND offer_status IN ('Accepted', 'Declined') GROUP BY 1)
SELECT month_start_date, CAST(decided AS BIGINT) AS offers_decided_in_month, CAST(accepted AS BIGINT) AS offers_accepted_in_month,
       CASE WHEN (decided) > 0 THEN CAST(CAST((2 * CAST(accepted AS HUGEINT) * 10000 + (decided)) // (2 * (decided)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS offer_accept_rate
FROM offers ORDER BY month_start_date
