-- Hires attributed to their application's source and campaign, per start month.
WITH hire_pairs AS (
  SELECT CAST(date_trunc('month', h.start_date) AS DATE) AS month_start_date, a.source_id, a.campaign_id, count(*) AS total_hires
  FROM fact_hire_hris h JOIN fact_application a ON a.application_id = h.application_id
  WHERE h.start_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT month_start_date, source_id, campaign_id, CAST(total_hires AS BIGINT) AS total_hires FROM hire_pairs
