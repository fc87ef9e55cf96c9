-- Declined offers per offer month, source and cleaned reason.
WITH reasons AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id,
         coalesce(NULLIF(trim(o.decline_reason, ' '), ''), 'UNKNOWN') AS decline_reason, CAST(count(*) AS BIGINT) AS declined_offers
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_status = 'Declined' AND o.offer_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM reasons
