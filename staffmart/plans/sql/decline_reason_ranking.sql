-- Decline reasons ranked by count with their share of all declines.
WITH reasons AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, coalesce(a.source_id, 'UNKNOWN') AS source_id,
         coalesce(NULLIF(trim(o.decline_reason, ' '), ''), 'UNKNOWN') AS decline_reason, CAST(count(*) AS BIGINT) AS declined_offers
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_status = 'Declined' AND o.offer_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT decline_reason, sum(declined_offers) AS d FROM reasons GROUP BY 1),
t AS (SELECT sum(d) AS total FROM r)
SELECT decline_reason, CAST(d AS BIGINT) AS declined_offers, CASE WHEN (t.total) > 0 THEN CAST(CAST((2 * CAST(d AS HUGEINT) * 10000 + (t.total)) // (2 * (t.total)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS decline_share,
       CAST(rank() OVER (ORDER BY d DESC) AS INTEGER) AS reason_rank
FROM r, t ORDER BY reason_rank, decline_reason
