-- Monthly spend mart with attributed offers, hires and unit costs.
WITH spend AS (
  SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month_start_date, source_id, campaign_id,
         CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(apply_starts) AS BIGINT) AS total_apply_starts, CAST(sum(applications_completed) AS BIGINT) AS total_applications,
         CAST(sum(spend_usd) AS DECIMAL(18,2)) AS total_spend_usd
  FROM fact_job_board_daily GROUP BY 1, 2, 3),
offer_pairs AS (
  SELECT CAST(date_trunc('month', o.offer_date) AS DATE) AS month_start_date, a.source_id, a.campaign_id, count(*) AS total_offers
  FROM fact_offer o JOIN fact_application a ON a.application_id = o.application_id
  WHERE o.offer_date IS NOT NULL GROUP BY 1, 2, 3),
hire_pairs AS (
  SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month_start_date, a.source_id, a.campaign_id, count(*) AS total_hires
  FROM fact_hire_hris h JOIN fact_application a ON a.application_id = h.application_id
  WHERE h.start_date IS NOT NULL GROUP BY 1, 2, 3),
mart AS (
  SELECT s.month_start_date, coalesce(s.source_id, 'UNKNOWN') AS source_id, coalesce(s.campaign_id, 'UNKNOWN') AS campaign_id,
         s.total_impressions, s.total_clicks, s.total_apply_starts, s.total_applications, s.total_spend_usd,
         CAST(coalesce(o.total_offers, 0) AS BIGINT) AS total_offers, CAST(coalesce(h.total_hires, 0) AS BIGINT) AS total_hires,
         CASE WHEN (s.total_applications) > 0 AND (s.total_spend_usd) IS NOT NULL THEN CAST(CAST(sign(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * 1 + (s.total_applications)) // (2 * (s.total_applications))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_application,
         CASE WHEN (coalesce(h.total_hires, 0)) > 0 AND (s.total_spend_usd) IS NOT NULL THEN CAST(CAST(sign(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.total_spend_usd) * 100 AS HUGEINT)) * 1 + (coalesce(h.total_hires, 0))) // (2 * (coalesce(h.total_hires, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_hire
  FROM spend s
  LEFT JOIN offer_pairs o ON o.month_start_date = s.month_start_date AND o.source_id = s.source_id AND o.campaign_id = s.campaign_id
  LEFT JOIN hire_pairs h ON h.month_start_date = s.month_start_date AND h.source_id = s.source_id AND h.campaign_id = s.campaign_id)
SELECT * FROM mart
