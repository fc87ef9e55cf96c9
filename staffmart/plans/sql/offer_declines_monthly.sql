-- Offers, declines and decline rate per offer month and source.
WITH od AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id, count(*) AS offers,
         count(*) FILTER (WHERE o.offer_status = 'Declined') AS declined
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_date IS NOT NULL GROUP BY 1, 2)
SELECT month_start_date, source_id, CAST(offers AS BIGINT) AS offers, CAST(declined AS BIGINT) AS declined_offers,
       CASE WHEN (offers) > 0 THEN CAST(CAST((2 * CAST(declined AS HUGEINT) * 10000 + (offers)) // (2 * (offers)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS offer_decline_rate
FROM od
