-- Spend, outcomes and unit costs per month and campaign, with the cost per hire to date.
WITH stacked AS (
  SELECT CAST(date_trunc('month', activity_date) AS DATE) AS m, campaign_id AS c, spend_usd AS spend, applications_completed AS apps, 0 AS offers, 0 AS hires FROM fact_job_board_daily
  UNION ALL SELECT CAST(date_trunc('month', offer_date) AS DATE), a.campaign_id, NULL, NULL, 1, 0 FROM fact_offer JOIN fact_application a USING (application_id) WHERE offer_date IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('month', start_date) AS DATE), a.campaign_id, NULL, NULL, 0, 1 FROM fact_hire_hris JOIN fact_application a USING (application_id) WHERE start_date IS NOT NULL),
monthly AS (
  SELECT m AS month_start_date, coalesce(c, 'UNKNOWN') AS campaign_id, CAST(sum(spend) AS DECIMAL(18,2)) AS total_spend_usd,
         CAST(sum(apps) AS BIGINT) AS total_applications, CAST(sum(offers) AS BIGINT) AS total_offers, CAST(sum(hires) AS BIGINT) AS total_hires
  FROM stacked GROUP BY 1, 2),
so_far AS (
  SELECT a.month_start_date, a.campaign_id, sum(b.total_spend_usd) AS spend, CAST(sum(b.total_hires) AS BIGINT) AS hires
  FROM monthly a JOIN monthly b ON b.campaign_id = a.campaign_id AND b.month_start_date <= a.month_start_date GROUP BY 1, 2)
SELECT monthly.*, CASE WHEN (total_applications) > 0 AND (total_spend_usd) IS NOT NULL THEN CAST(CAST((2 * CAST((total_spend_usd) * 100 AS HUGEINT) + (total_applications)) // (2 * (total_applications)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_application,
       CASE WHEN (total_hires) > 0 AND (total_spend_usd) IS NOT NULL THEN CAST(CAST((2 * CAST((total_spend_usd) * 100 AS HUGEINT) + (total_hires)) // (2 * (total_hires)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_hire,
       CASE WHEN (so_far.hires) > 0 AND (so_far.spend) IS NOT NULL THEN CAST(CAST((2 * CAST((so_far.spend) * 100 AS HUGEINT) + (so_far.hires)) // (2 * (so_far.hires)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cost_per_hire_to_date
FROM monthly LEFT JOIN so_far ON so_far.month_start_date = monthly.month_start_date AND so_far.campaign_id = monthly.campaign_id
