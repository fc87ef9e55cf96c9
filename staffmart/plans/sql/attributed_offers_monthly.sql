-- Offers attributed to their application's source and campaign, per offer month.
WITH offer_pairs AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, a.source_id, a.campaign_id, count(*) AS total_offers
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT month_start_date, source_id, campaign_id, CAST(total_offers AS BIGINT) AS total_offers FROM offer_pairs
