-- Days from offer to acceptance per offer month and application source.
WITH a AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, coalesce(p.source_id, 'UNKNOWN') AS source_id, o.time_to_accept_days AS d
  FROM fact_offer o JOIN fact_application p ON p.application_id = o.application_id
  WHERE o.offer_status = 'Accepted' AND o.offer_date IS NOT NULL AND o.time_to_accept_days >= 0)
SELECT month_start_date, source_id, CAST(count(*) AS BIGINT) AS accepted_offers,
       CASE WHEN (count(*)) > 0 AND (sum(d)) IS NOT NULL THEN CAST(CAST(sign(CAST(sum(d) AS HUGEINT)) * ((2 * abs(CAST(sum(d) AS HUGEINT)) * 100 + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_days_to_accept,
       CAST(quantile_cont(d, 0.5) AS DECIMAL(10,2)) AS median_days_to_accept,
       CAST(max(d) AS INTEGER) AS max_days_to_accept
FROM a GROUP BY 1, 2
